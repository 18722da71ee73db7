WITH paced AS (
    SELECT
        site_id, customer_account AS CustCardNumber, utc_clock, Total,
        lag(utc_clock) OVER (PARTITION BY site_id, customer_account ORDER BY utc_clock) AS previous
    FROM ticket_rows
    WHERE customer_account IS NOT NULL AND loaded_at <= utc_clock + INTERVAL 24 HOURS
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (utc_clock > previous + INTERVAL 30 MINUTES)
            OVER (PARTITION BY site_id, CustCardNumber ORDER BY utc_clock) AS visit
    FROM paced
)
SELECT
    site_id, CustCardNumber, min(utc_clock) AS first_time, max(utc_clock) AS last_time,
    count(*) AS n_docs, round(coalesce(sum(Total), 0), 2) AS Spend
FROM numbered
GROUP BY site_id, CustCardNumber, visit
