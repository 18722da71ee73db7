SELECT
    site_id, isodow(local_clock)::INTEGER AS weekday, hour(local_clock)::INTEGER AS local_hour,
    count(*) AS n_docs,
    count(DISTINCT real_day) AS n_days,
    count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS site_share,
    avg(WaitTime) AS avg_wait,
    list(WaitTime ORDER BY WaitTime NULLS LAST)[(9 * count(WaitTime) + 9) // 10] AS p90_wait
FROM ticket_rows
WHERE local_clock IS NOT NULL
GROUP BY site_id, weekday, local_hour
