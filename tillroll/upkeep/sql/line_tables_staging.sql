WITH staged (table_name, site_id, "Date", doc_id, amount) AS (
    SELECT 'headers', site_id, "Date", doc_id, Total FROM ticket_rows
    UNION ALL SELECT 'item_lines', site_id, "Date", doc_id, LineTot FROM item_rows
    UNION ALL SELECT 'payment_lines', site_id, "Date", doc_id, NULL FROM payment_rows
    UNION ALL SELECT 'loyalty_lines', site_id, "Date", doc_id, DiscAmount FROM loyalty_rows
)
SELECT
    table_name, site_id, "Date",
    count(*) AS n_rows, count(DISTINCT doc_id) AS n_docs, round(sum(amount), 2) AS amount
FROM staged
GROUP BY ALL
