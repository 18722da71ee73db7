WITH sold AS (
    SELECT site_id, "Date", CategoryNum, CategoryDesc, sum(Qty) AS "Count"
    FROM item_rows
    WHERE is_sale AND "Date" IS NOT NULL AND has_cat
    GROUP BY ALL
),
sides AS (
    SELECT *, 'top' AS side, -"Count" AS sort_key FROM sold
    UNION ALL
    SELECT *, 'bottom', "Count" FROM sold
)
SELECT
    site_id, "Date", side,
    row_number() OVER (
        PARTITION BY site_id, "Date", side
        ORDER BY sort_key NULLS LAST, CategoryNum NULLS FIRST, CategoryDesc NULLS FIRST
    )::INTEGER AS place,
    CategoryNum, CategoryDesc, "Count"
FROM sides
QUALIFY place <= 10
