SELECT site_id, UPCNum, real_day, Qty, LineTot
FROM item_rows
WHERE is_sale AND ltrim(trim(UPCNum, ' '), '0') <> '' AND real_day IS NOT NULL AND Qty > 0
