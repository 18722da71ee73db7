WITH first_payments AS (
    SELECT doc_id, first(MopName ORDER BY pay_no) AS MopName FROM payment_rows GROUP BY ALL
)
SELECT
    site_id, DeptNum, MopName,
    count(*) AS n_lines, count(DISTINCT doc_id) AS n_docs, round(sum(LineTot), 2) AS Amount
FROM item_rows LEFT JOIN first_payments USING (doc_id)
WHERE tranType IS NOT NULL
GROUP BY ALL
