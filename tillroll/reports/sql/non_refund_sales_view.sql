SELECT
    doc_id, line_no, site_id, "Date", TxnNum, UPCNum, UPCDesc, DeptNum, CategoryNum, Qty, tranType,
    is_sale AS strict_keep
FROM item_rows
WHERE tranType IS NOT NULL
