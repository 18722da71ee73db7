SELECT
    *,
    "Count" / sum("Count") OVER (PARTITION BY site_id, CardType) AS site_share,
    sum("Count") OVER (PARTITION BY CardType, EntryMethod) / sum("Count") OVER (PARTITION BY CardType) AS chain_share
FROM (
    SELECT site_id, CardType, EntryMethod, count(*) AS "Count"
    FROM payment_rows
    WHERE CardType IS NOT NULL
    GROUP BY ALL
)
