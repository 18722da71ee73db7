WITH versions AS (
    SELECT doc_id, site_id, NULL AS revision_id, loaded_at AS valid_from, false AS is_deleted, trans
    FROM pos_transactions
    UNION ALL
    SELECT DISTINCT ON (revision_id) doc_id, site_id, revision_id, revised_at, is_deleted, trans FROM pos_revisions
)
SELECT
    doc_id, (row_number() OVER in_order)::INTEGER AS version_no, site_id, revision_id, valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    CASE
        WHEN is_deleted THEN 'deleted'
        WHEN count_if(NOT is_deleted) OVER in_order = 1 THEN 'created'
        WHEN lag(is_deleted) OVER in_order THEN 'restored'
        WHEN trans IS NOT DISTINCT FROM lag(trans) OVER in_order THEN 'resaved'
        ELSE 'edited'
    END AS change,
    if(is_deleted, NULL, trans.type) AS tranType,
    if(is_deleted, NULL, trans.trValue.trTotWTax) AS Total,
    valid_to IS NULL AND NOT is_deleted AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY doc_id ORDER BY revision_id IS NOT NULL, valid_from, revision_id)
