SELECT doc_id, site_id, "Date", TxnNum, tranType, CashierName, WaitTime, Total
FROM ticket_rows
