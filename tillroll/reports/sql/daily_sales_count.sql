SELECT site_id, "Date", count(tranType) AS TxnCount
FROM ticket_rows
GROUP BY ALL
