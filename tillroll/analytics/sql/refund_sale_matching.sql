WITH by_card AS (
    SELECT * FROM item_rows WHERE local_clock IS NOT NULL AND customer_account IS NOT NULL AND UPCNum IS NOT NULL
)
SELECT
    refund.doc_id, refund.line_no, refund.site_id, refund.UPCNum,
    sale.doc_id AS sale_doc_id, date_diff('second', sale.local_clock, refund.local_clock) AS seconds_since
FROM (SELECT * FROM by_card WHERE is_refund) AS refund
LEFT JOIN (SELECT * FROM by_card WHERE is_sale) AS sale
    ON sale.site_id = refund.site_id
    AND sale.customer_account = refund.customer_account
    AND sale.UPCNum = refund.UPCNum
    AND sale.local_clock BETWEEN refund.local_clock - INTERVAL 30 DAYS AND refund.local_clock
QUALIFY row_number() OVER (
    PARTITION BY refund.doc_id, refund.line_no ORDER BY sale.local_clock DESC, sale.doc_id DESC
) = 1
