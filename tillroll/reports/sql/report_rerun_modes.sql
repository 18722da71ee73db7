SELECT 'append' AS write_mode, *, 2::BIGINT AS copies FROM sales_by_mop
UNION ALL
SELECT 'overwrite', *, 1 FROM sales_by_mop
