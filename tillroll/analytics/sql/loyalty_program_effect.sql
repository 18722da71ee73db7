WITH member_fills AS (
    SELECT doc_id, line_no, site_id, LoyaltyProgram, Volume AS pumped, sum(DiscAmount) AS given
    FROM loyalty_rows
    WHERE is_sale AND line_type = 'postFuel' AND Volume > 0 AND LoyaltyProgram IS NOT NULL
    GROUP BY ALL
),
other_fills AS (
    SELECT site_id, avg(Volume) AS other_avg_fill
    FROM item_rows ANTI JOIN member_fills USING (doc_id, line_no)
    WHERE is_sale AND line_type = 'postFuel' AND Volume > 0
    GROUP BY ALL
)
SELECT
    site_id, LoyaltyProgram, count(*) AS n_fills, sum(pumped) AS Volume, avg(pumped) AS avg_fill,
    coalesce(sum(given), 0) AS DiscAmount, coalesce(sum(given), 0) / sum(pumped) AS disc_per_unit, other_avg_fill
FROM member_fills LEFT JOIN other_fills USING (site_id)
GROUP BY ALL
