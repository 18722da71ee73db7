SELECT
    site_id, sha256(CustCardNumber) AS customer_hash,
    count(DISTINCT (date_text, TxnNum)) AS n_visits, count(DISTINCT "Date") AS n_days, count(*) AS n_lines
FROM payment_rows
WHERE CustCardNumber IS NOT NULL AND date_text IS NOT NULL AND TxnNum IS NOT NULL
GROUP BY ALL
HAVING n_visits >= 2
