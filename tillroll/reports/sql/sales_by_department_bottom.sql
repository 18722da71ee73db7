SELECT site_id, "Date", DeptNum, DeptDesc, count(*) FILTER (has_dept) AS "Count"
FROM item_rows
WHERE tranType IS NOT NULL AND "Date" IS NOT NULL
GROUP BY site_id, "Date", DeptNum, DeptDesc
QUALIFY row_number() OVER (
    PARTITION BY site_id, "Date" ORDER BY "Count" ASC, DeptNum NULLS FIRST, DeptDesc NULLS FIRST
) <= 10
