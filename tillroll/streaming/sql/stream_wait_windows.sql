SELECT site_id, window_start, count(*) AS n_docs, avg(WaitTime) AS avg_wait, max(WaitTime) AS max_wait
FROM (
    SELECT
        site_id, WaitTime,
        time_bucket(INTERVAL 15 MINUTES, utc_clock) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ticket_rows
    WHERE WaitTime IS NOT NULL AND loaded_at <= utc_clock + INTERVAL 24 HOURS
)
GROUP BY ALL
