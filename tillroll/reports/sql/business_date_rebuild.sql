WITH rankings (collection, site_id, "Date", item_num, item_desc, "Count") AS (
    SELECT 'salesByUpcTop', * FROM sales_by_upc_top
    UNION ALL SELECT 'salesByUpcBottom', * FROM sales_by_upc_bottom
    UNION ALL SELECT 'salesByCategoryTop', * FROM sales_by_category_top
    UNION ALL SELECT 'salesByCategoryBottom', * FROM sales_by_category_bottom
    UNION ALL SELECT 'salesByDepartmentTop', * FROM sales_by_department_top
    UNION ALL SELECT 'salesByDepartmentBottom', * FROM sales_by_department_bottom
)
SELECT * FROM rankings WHERE "Date" = '2024-03-15'
