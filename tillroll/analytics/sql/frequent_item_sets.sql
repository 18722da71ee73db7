-- Frequent sets grow one product at a time, each carrying the list of its baskets.
WITH RECURSIVE size AS (
    SELECT count(DISTINCT doc_id) AS n, greatest(5, n / 500) AS needed FROM basket_items
),
found (upcs, baskets) AS (
    SELECT [UPCNum], list(doc_id) FROM basket_items GROUP BY UPCNum HAVING count(*) >= (SELECT needed FROM size)
    UNION ALL
    SELECT list_append(upcs, UPCNum), list(doc_id)
    FROM (SELECT upcs, unnest(baskets) AS doc_id FROM found) JOIN basket_items USING (doc_id)
    WHERE UPCNum > upcs[-1]
    GROUP BY upcs, UPCNum
    HAVING count(*) >= (SELECT needed FROM size)
)
SELECT upcs, len(upcs)::INTEGER AS set_size, len(baskets) AS n_baskets, n_baskets / (SELECT n FROM size) AS support
FROM found
