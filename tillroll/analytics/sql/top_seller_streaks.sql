WITH leaders AS (
    SELECT
        site_id, real_day, UPCNum, sum(Qty) AS sold,
        row_number() OVER (PARTITION BY site_id, real_day ORDER BY sum(Qty) DESC, UPCNum) AS place
    FROM item_rows
    WHERE is_sale AND real_day IS NOT NULL AND UPCNum IS NOT NULL AND Qty IS NOT NULL
    GROUP BY site_id, real_day, UPCNum
    QUALIFY place <= 10
),
starts AS (
    SELECT *, coalesce(real_day - lag(real_day) OVER (PARTITION BY site_id, UPCNum ORDER BY real_day), 2) > 1 AS is_new
    FROM leaders
),
streaks AS (
    SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY site_id, UPCNum ORDER BY real_day) AS streak FROM starts
)
SELECT
    site_id, UPCNum, min(real_day)::VARCHAR AS first_date, max(real_day)::VARCHAR AS last_date,
    count(*)::INTEGER AS n_days, min(place)::INTEGER AS best_place, sum(sold) AS Qty
FROM streaks
GROUP BY site_id, UPCNum, streak
HAVING n_days >= 2
