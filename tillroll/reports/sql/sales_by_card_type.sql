SELECT site_id, "Date", CardType, count(*) AS "Count"
FROM payment_rows
GROUP BY ALL
