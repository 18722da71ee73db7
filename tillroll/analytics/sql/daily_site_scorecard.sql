WITH parts AS (
    SELECT
        site_id, "Date",
        count(tranType) AS TxnCount, round(sum(Total), 2) AS Takings, avg(WaitTime) AS AvgWaitTime
    FROM ticket_rows GROUP BY ALL
    UNION ALL BY NAME
    SELECT site_id, "Date", sum(abs(LineTot)) AS FuelAmount, sum(abs(Volume)) AS FuelVolume
    FROM item_rows WHERE line_type = 'postFuel' GROUP BY ALL
    UNION ALL BY NAME
    SELECT site_id, "Date", sum(DiscAmount) AS DiscAmount FROM loyalty_rows GROUP BY ALL
    UNION ALL BY NAME
    SELECT site_id, "Date", sum("Count") AS PayCount, first(MopName ORDER BY "Count" DESC, MopName) AS TopMop
    FROM sales_by_mop GROUP BY ALL
)
SELECT * REPLACE (coalesce(PayCount, 0)::BIGINT AS PayCount)
FROM (SELECT site_id, "Date", max(COLUMNS(* EXCLUDE (site_id, "Date"))) FROM parts GROUP BY ALL)
