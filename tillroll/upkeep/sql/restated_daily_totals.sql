WITH merged AS (
    SELECT doc_id, site_id, loaded_at, trans FROM pos_transactions ANTI JOIN pos_revisions USING (doc_id)
    UNION ALL
    SELECT doc_id, site_id, revised_at, trans FROM pos_revisions
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY revised_at DESC, revision_id DESC) = 1 AND NOT is_deleted
),
states AS (
    SELECT false AS is_current, site_id, trans FROM pos_transactions
    UNION ALL
    SELECT true, site_id, trans FROM merged
    QUALIFY trans.trHeader.date IS NULL OR trans.trHeader.trTickNum.trSeq IS NULL OR row_number() OVER (
        PARTITION BY site_id, trans.trHeader.date, trans.trHeader.trTickNum.trSeq ORDER BY loaded_at DESC, doc_id DESC
    ) = 1
)
SELECT
    site_id, substr(trans.trHeader.date, 1, 10) AS "Date",
    count(trans.type) FILTER (NOT is_current) AS stored_count,
    count(trans.type) FILTER (is_current) AS current_count,
    round(coalesce(sum(trans.trValue.trTotWTax) FILTER (NOT is_current), 0), 2) AS stored_takings,
    round(coalesce(sum(trans.trValue.trTotWTax) FILTER (is_current), 0), 2) AS current_takings
FROM states
GROUP BY ALL
HAVING stored_count <> current_count OR stored_takings <> current_takings
