WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY UPCNum) AS n FROM basket_items
),
pairs AS (
    SELECT a.UPCNum AS upc_a, b.UPCNum AS upc_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM counted AS a JOIN counted AS b ON a.doc_id = b.doc_id AND a.UPCNum < b.UPCNum
    WHERE a.n >= 5 AND b.n >= 5
    GROUP BY ALL
    HAVING n_both >= 5
)
SELECT
    *, n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
    n_both * (SELECT count(DISTINCT doc_id) FROM basket_items) / (n_a * n_b) AS lift
FROM pairs
