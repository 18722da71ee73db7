SELECT site_id, "Date", EntryMethod, count(*) AS "Count"
FROM payment_rows
GROUP BY ALL
