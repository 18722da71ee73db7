WITH parts AS (
    SELECT site_id, real_day, count(*) AS tickets FROM ticket_rows WHERE is_sale GROUP BY ALL
    UNION ALL BY NAME
    SELECT site_id, real_day, sum(Qty) AS sold, count(DISTINCT doc_id) AS indoor
    FROM item_rows WHERE is_sale AND UPCNum IS NOT NULL AND coalesce(line_type, '') <> 'postFuel' GROUP BY ALL
    UNION ALL BY NAME
    SELECT site_id, real_day, sum(abs(LineTot)) AS turnover FROM item_rows WHERE is_sale GROUP BY ALL
    UNION ALL BY NAME
    SELECT site_id, real_day, sum(DiscAmount) AS given FROM loyalty_rows WHERE is_sale GROUP BY ALL
)
SELECT
    site_id, real_day::VARCHAR AS "Date",
    coalesce(max(sold), 0) AS QtySold,
    coalesce(100 * max(given) / nullif(max(turnover), 0), 0) AS Discount,
    max(tickets) AS TotCustCount,
    dayname(real_day) AS "Day",
    coalesce(max(indoor), 0) AS IndoorCustCount
FROM parts
WHERE real_day IS NOT NULL
GROUP BY site_id, real_day
