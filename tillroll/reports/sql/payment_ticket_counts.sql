SELECT site_id, "Date", breakdown, label, count(*) AS n_lines, count(DISTINCT TxnNum) AS n_tickets
FROM (
    SELECT
        site_id, "Date", TxnNum,
        unnest(['mop', 'card_type', 'entry_method']) AS breakdown,
        unnest([MopName, CardType, EntryMethod]) AS label
    FROM payment_rows
)
GROUP BY ALL
