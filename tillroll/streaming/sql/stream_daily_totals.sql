SELECT
    site_id, "Date", count(tranType) AS TxnCount, avg(Total) AS AvgAmount, avg(WaitTime) AS AvgWaitTime,
    max(loaded_at) AS last_loaded
FROM ticket_rows
GROUP BY ALL
