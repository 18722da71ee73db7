SELECT site_id, "Date", CashierName, avg(WaitTime) AS AvgWaitTime
FROM ticket_rows
GROUP BY ALL
