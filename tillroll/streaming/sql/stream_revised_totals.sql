SELECT
    site_id, "Date", count(*) AS n_docs, count(tranType) AS TxnCount, round(coalesce(sum(Total), 0), 2) AS Takings
FROM revisions_merge
GROUP BY ALL
