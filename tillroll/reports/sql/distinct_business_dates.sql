SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY "Date" NULLS FIRST)::INTEGER AS date_no
FROM (SELECT DISTINCT site_id, "Date" FROM item_rows)
