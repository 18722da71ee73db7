WITH rung_up AS (
    SELECT site_id, UPCNum, real_day, round_even(LineTot / Qty * 100, 0) / 100 AS price, count(*) AS n
    FROM dated_product_sales
    WHERE LineTot > 0
    GROUP BY ALL
),
led AS (
    SELECT
        site_id, UPCNum, real_day, max(n) AS votes, sum(n) AS n_of_day, max(price) FILTER (place = 1) AS highest,
        CASE WHEN count(*) FILTER (place = 1) = 1 THEN highest END AS leader
    FROM (SELECT *, rank() OVER (PARTITION BY site_id, UPCNum, real_day ORDER BY n DESC) AS place FROM rung_up)
    GROUP BY site_id, UPCNum, real_day
),
judged AS (
    SELECT *, CASE WHEN votes > 1 OR leader = lead(leader) OVER days THEN leader END AS confirmed
    FROM led
    WINDOW days AS (PARTITION BY site_id, UPCNum ORDER BY real_day)
),
daily AS (
    SELECT
        site_id, UPCNum, real_day, n_of_day,
        coalesce(
            arg_max(confirmed, real_day) OVER (shelf ORDER BY real_day),
            arg_min(confirmed, real_day) OVER shelf,
            max(highest) OVER shelf
        ) AS unit_price
    FROM judged
    WINDOW shelf AS (PARTITION BY site_id, UPCNum)
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY site_id, UPCNum ORDER BY real_day)
            - row_number() OVER (PARTITION BY site_id, UPCNum, unit_price ORDER BY real_day) AS run
    FROM daily
)
SELECT
    site_id, UPCNum, unit_price,
    lag(unit_price) OVER (PARTITION BY site_id, UPCNum ORDER BY min(real_day)) AS previous_price,
    min(real_day)::VARCHAR AS first_date, max(real_day)::VARCHAR AS last_date, sum(n_of_day)::BIGINT AS n_lines
FROM runs
GROUP BY site_id, UPCNum, unit_price, run
