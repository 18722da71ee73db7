SELECT site_id, "Date", UPCNum, UPCDesc, sum(Qty) AS "Count"
FROM item_rows
WHERE tranType IS NOT NULL AND "Date" IS NOT NULL AND UPCNum IS NOT NULL
GROUP BY site_id, "Date", UPCNum, UPCDesc, Qty
QUALIFY row_number() OVER (
    PARTITION BY site_id, "Date"
    ORDER BY sum(Qty) ASC NULLS FIRST, UPCNum NULLS FIRST, UPCDesc NULLS FIRST, Qty NULLS FIRST
) <= 10
