WITH card_uses AS (
    SELECT customer_account, site_id, utc_clock, min(doc_id) AS doc_id
    FROM ticket_rows
    WHERE is_sale AND NOT regexp_matches(customer_account, '^\s*$|[Xx*]{4}') AND utc_clock IS NOT NULL
    GROUP BY ALL
),
shared_accounts AS (
    SELECT
        customer_account,
        first(doc_id ORDER BY utc_clock, doc_id) AS first_doc_id,
        first(site_id ORDER BY utc_clock, doc_id) AS first_site_id
    FROM card_uses
    GROUP BY customer_account
    HAVING count(DISTINCT site_id) >= greatest(5, (SELECT count(DISTINCT site_id) / 4 FROM card_uses))
),
paced AS (
    SELECT
        doc_id, site_id, sha256(customer_account) AS customer_hash,
        lag(doc_id) OVER uses AS previous_doc_id,
        lag(site_id) OVER uses AS previous_site_id,
        date_diff('second', lag(utc_clock) OVER uses, utc_clock) AS seconds_since
    FROM card_uses ANTI JOIN shared_accounts USING (customer_account)
    WINDOW uses AS (PARTITION BY customer_account ORDER BY utc_clock, doc_id)
)
SELECT 'site_hop' AS finding, * FROM paced WHERE previous_site_id <> site_id AND seconds_since <= 15 * 60
UNION ALL
SELECT 'shared_account', first_doc_id, first_site_id, sha256(customer_account), NULL, NULL, NULL FROM shared_accounts
