-- One row per loyalty discount of an item line.
SELECT * EXCLUDE (entry), entry.programID AS LoyaltyProgram, entry.PPGTotDisc AS DiscAmount
FROM (
    SELECT * EXCLUDE (discounts), unnest(discounts) AS entry, generate_subscripts(discounts, 1)::INTEGER AS disc_no
    FROM item_rows
)
