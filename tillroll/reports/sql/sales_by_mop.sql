SELECT site_id, "Date", MopName, count(*) AS "Count"
FROM payment_rows
GROUP BY ALL
