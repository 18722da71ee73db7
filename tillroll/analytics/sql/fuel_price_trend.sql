WITH daily AS (
    SELECT site_id, FuelProductDesc, "Date", real_day, sum(abs(LineTot)) AS taken, sum(abs(Volume)) AS pumped
    FROM item_rows
    WHERE real_day IS NOT NULL AND line_type = 'postFuel' AND FuelProductDesc IS NOT NULL
        AND LineTot <> 0 AND Volume <> 0
    GROUP BY ALL
)
SELECT
    site_id, FuelProductDesc, "Date",
    taken / pumped AS unit_price,
    lag(taken / pumped) OVER (PARTITION BY site_id, FuelProductDesc ORDER BY real_day) AS prev_price,
    sum(taken) OVER last_week / sum(pumped) OVER last_week AS price_7d,
    sum(taken) OVER chain / sum(pumped) OVER chain AS chain_price
FROM daily
WINDOW
    last_week AS (PARTITION BY site_id, FuelProductDesc ORDER BY real_day RANGE INTERVAL 6 DAYS PRECEDING),
    chain AS (PARTITION BY FuelProductDesc, real_day)
