SELECT site_id, "Date", CategoryNum, CategoryDesc, sum(Qty) AS "Count"
FROM item_rows
WHERE tranType IS NOT NULL AND "Date" IS NOT NULL AND has_cat
GROUP BY site_id, "Date", CategoryNum, CategoryDesc, Qty
QUALIFY row_number() OVER (
    PARTITION BY site_id, "Date"
    ORDER BY sum(Qty) ASC NULLS FIRST, CategoryNum NULLS FIRST, CategoryDesc NULLS FIRST, Qty NULLS FIRST
) <= 10
