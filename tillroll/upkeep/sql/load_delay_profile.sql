SELECT
    site_id, count(*) AS n_docs,
    count(*) FILTER (delay IS NULL) AS n_untimed,
    count(*) FILTER (delay < 0) AS n_ahead,
    count(*) FILTER (delay <= 3600) / nullif(count(delay), 0) AS within_hour,
    count(*) FILTER (delay <= 24 * 3600) / nullif(count(delay), 0) AS within_day,
    count(*) FILTER (delay <= 7 * 24 * 3600) / nullif(count(delay), 0) AS within_week
FROM (SELECT site_id, floor(epoch(loaded_at)) - epoch(utc_clock) AS delay FROM ticket_rows)
GROUP BY ALL
