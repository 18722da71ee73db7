WITH sold AS (
    SELECT site_id, "Date", UPCNum, UPCDesc, sum(Qty) AS "Count"
    FROM item_rows
    WHERE is_sale AND "Date" IS NOT NULL AND UPCNum IS NOT NULL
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
        ORDER BY sort_key NULLS LAST, UPCNum NULLS FIRST, UPCDesc NULLS FIRST
    )::INTEGER AS place,
    UPCNum, UPCDesc, "Count"
FROM sides
QUALIFY place <= 10
