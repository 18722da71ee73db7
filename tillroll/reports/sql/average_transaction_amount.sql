SELECT site_id, "Date", avg(Total) AS AvgAmount
FROM ticket_rows
GROUP BY ALL
