WITH winners AS (
    SELECT * FROM pos_revisions
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
merged AS (
    SELECT doc_id, site_id, 'unchanged' AS outcome, NULL AS revision_id, trans
    FROM pos_transactions ANTI JOIN winners USING (doc_id)
    UNION ALL
    SELECT
        doc_id, site_id,
        CASE WHEN doc_id IN (SELECT doc_id FROM pos_transactions) THEN 'replaced' ELSE 'inserted' END,
        revision_id, trans
    FROM winners
    WHERE NOT is_deleted
)
SELECT
    * EXCLUDE (trans),
    trans.type AS tranType,
    substr(trans.trHeader.date, 1, 10) AS "Date",
    trans.trValue.trTotWTax AS Total,
    coalesce(len(trans.trLines.trLine), 0)::INTEGER AS n_lines
FROM merged
