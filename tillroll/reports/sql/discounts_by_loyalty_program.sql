SELECT site_id, "Date", LoyaltyProgram, sum(DiscAmount) AS DiscAmount
FROM loyalty_rows
GROUP BY ALL
