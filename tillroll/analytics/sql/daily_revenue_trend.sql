WITH daily AS (
    SELECT site_id, "Date", real_day, coalesce(sum(Total), 0) AS amount
    FROM ticket_rows
    WHERE real_day IS NOT NULL AND coalesce(tranType, '') <> 'void'
    GROUP BY ALL
)
SELECT
    today.site_id, today."Date",
    round(today.amount, 2) AS Takings,
    round(sum(past.amount) FILTER (today.real_day - past.real_day <= 6), 2) AS takings_7d,
    round(sum(past.amount) FILTER (past."Date"[:7] = today."Date"[:7]), 2) AS month_to_date,
    round(sum(past.amount) FILTER (today.real_day - past.real_day = 7), 2) AS week_ago,
    (min(today.real_day - past.real_day - 1) FILTER (past.real_day < today.real_day))::INTEGER AS silent_days
FROM daily AS today JOIN daily AS past ON past.site_id = today.site_id AND past.real_day <= today.real_day
GROUP BY ALL
