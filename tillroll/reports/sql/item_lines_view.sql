SELECT
    doc_id, line_no, site_id, "Date", TxnNum, tranType, line_type, UPCNum, UPCDesc,
    DeptNum, DeptDesc, CategoryNum, CategoryDesc, Qty, LineTot, has_dept, has_cat
FROM item_rows
