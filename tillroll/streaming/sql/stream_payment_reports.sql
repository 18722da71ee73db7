SELECT 'salesByMOP' AS collection, * RENAME (MopName AS label) FROM sales_by_mop
UNION ALL SELECT 'salesByCardType', * FROM sales_by_card_type
UNION ALL SELECT 'salesByEntryMethod', * FROM sales_by_entry_method
