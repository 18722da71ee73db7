SELECT
    doc_id, site_id, TxnNum, Total,
    count(*) OVER copies AS n_copies,
    min(loaded_at) OVER copies AS first_loaded,
    count(DISTINCT coalesce(to_json(trans), 'null')) OVER copies > 1 AS differs
FROM ticket_rows
WINDOW copies AS (
    PARTITION BY site_id, date_text, TxnNum, CASE WHEN date_text IS NULL OR TxnNum IS NULL THEN doc_id END
)
QUALIFY row_number() OVER (copies ORDER BY loaded_at DESC, doc_id DESC) = 1
