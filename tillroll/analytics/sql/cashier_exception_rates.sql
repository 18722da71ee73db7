WITH cashiers AS (
    SELECT
        site_id, CashierName, count(*) AS n_docs,
        count(*) FILTER (tranType = 'void') AS n_voids, count(*) FILTER (is_refund) AS n_refunds,
        coalesce(sum(abs(Total)) FILTER (NOT is_sale), 0) AS exception_amount
    FROM ticket_rows
    WHERE tranType IS NOT NULL AND CashierName IS NOT NULL
    GROUP BY ALL
),
rates AS (
    SELECT
        *,
        (n_voids + n_refunds) / n_docs AS exception_rate,
        (
            SELECT sum(n_voids + n_refunds) / sum(n_docs)
            FROM cashiers AS peer
            WHERE peer.site_id = own.site_id AND peer.CashierName <> own.CashierName
        ) AS peer_rate
    FROM cashiers AS own
)
SELECT *, exception_rate / nullif(peer_rate, 0) AS rate_ratio FROM rates
