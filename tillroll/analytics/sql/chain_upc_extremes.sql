WITH sold AS (
    SELECT UPCNum, sum(Qty) AS Qty, count(DISTINCT site_id) AS n_sites
    FROM item_rows
    WHERE is_sale AND UPCNum IS NOT NULL AND Qty IS NOT NULL
    GROUP BY ALL
)
SELECT 'top' AS side, row_number() OVER (ORDER BY Qty DESC, UPCNum)::INTEGER AS place, * FROM sold QUALIFY place <= 10
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY Qty, UPCNum)::INTEGER AS place, * FROM sold QUALIFY place <= 10
