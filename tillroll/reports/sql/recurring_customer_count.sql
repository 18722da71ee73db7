SELECT site_id, CustCardNumber, count(*) AS "Count"
FROM payment_rows
WHERE CustCardNumber IS NOT NULL
GROUP BY site_id, CustCardNumber
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, CustCardNumber) <= 10
