WITH present AS (
    SELECT site_id, TxnNum::HUGEINT AS n, min(doc_id) AS doc_id FROM ticket_rows WHERE TxnNum IS NOT NULL GROUP BY ALL
),
linked AS (
    SELECT *, lead(n) OVER rising AS next_n, lead(doc_id) OVER rising AS next_doc
    FROM present
    WINDOW rising AS (PARTITION BY site_id ORDER BY n)
)
SELECT
    site_id, try_cast(n + 1 AS BIGINT) AS first_missing, try_cast(next_n - 1 AS BIGINT) AS last_missing,
    try_cast(next_n - n - 1 AS BIGINT) AS n_missing, doc_id AS doc_before, next_doc AS doc_after
FROM linked
WHERE next_n - n > 1
