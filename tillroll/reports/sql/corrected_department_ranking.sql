WITH sold AS (
    SELECT site_id, "Date", DeptNum, DeptDesc, Qty FROM item_rows WHERE is_sale AND "Date" IS NOT NULL AND has_dept
),
measured AS (
    SELECT * EXCLUDE (Qty), 'lines' AS measure, count(*)::DOUBLE AS "Count" FROM sold GROUP BY ALL
    UNION ALL
    SELECT * EXCLUDE (Qty), 'qty', sum(Qty) FROM sold GROUP BY ALL
),
sides AS (
    SELECT *, 'top' AS side, -"Count" AS sort_key FROM measured
    UNION ALL
    SELECT *, 'bottom', "Count" FROM measured
)
SELECT
    site_id, "Date", measure, side,
    row_number() OVER (
        PARTITION BY site_id, "Date", measure, side
        ORDER BY sort_key NULLS LAST, DeptNum NULLS FIRST, DeptDesc NULLS FIRST
    )::INTEGER AS place,
    DeptNum, DeptDesc, "Count"
FROM sides
QUALIFY place <= 10
