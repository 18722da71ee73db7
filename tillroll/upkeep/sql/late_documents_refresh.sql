SELECT
    site_id, "Date", count(tranType) AS TxnCount, avg(Total) AS AvgAmount,
    CASE
        WHEN bool_and(loaded_at < '2024-04-01') THEN 'kept'
        WHEN bool_or(loaded_at < '2024-04-01') THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM ticket_rows
GROUP BY ALL
