SELECT
    site_id, "Date",
    count(*) FILTER (is_sale) AS TxnCount,
    avg(Total) FILTER (is_sale) AS AvgAmount,
    avg(WaitTime) FILTER (is_sale) AS AvgWaitTime,
    count(*) FILTER (is_refund) AS n_refunds,
    coalesce(sum(abs(Total)) FILTER (is_refund), 0) AS RefundAmount,
    count(*) FILTER (tranType = 'void') AS n_voids
FROM ticket_rows
WHERE tranType IS NOT NULL
GROUP BY ALL
