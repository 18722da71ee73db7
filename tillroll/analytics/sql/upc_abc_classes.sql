WITH described AS (
    SELECT UPCNum, UPCDesc, count(*) AS n, sum(LineTot) AS taken
    FROM item_rows
    WHERE is_sale AND UPCNum IS NOT NULL
    GROUP BY ALL
),
products AS (
    SELECT
        UPCNum, first(UPCDesc ORDER BY n DESC, UPCDesc) FILTER (UPCDesc IS NOT NULL) AS UPCDesc,
        round(sum(taken), 2)::DECIMAL(18, 2) AS exact
    FROM described
    GROUP BY UPCNum
    HAVING exact > 0
),
ranked AS (
    SELECT *, row_number() OVER falling AS place, sum(exact) OVER falling AS so_far, sum(exact) OVER () AS total
    FROM products
    WINDOW falling AS (ORDER BY exact DESC, UPCNum)
)
SELECT
    UPCNum, UPCDesc, exact::DOUBLE AS Amount, place, so_far::DOUBLE / total::DOUBLE AS cum_share,
    CASE WHEN so_far - exact < 0.8 * total THEN 'A' WHEN so_far - exact < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
