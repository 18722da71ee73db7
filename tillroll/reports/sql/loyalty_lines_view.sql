SELECT doc_id, line_no, disc_no, site_id, "Date", TxnNum, FuelProductDesc, Volume, LoyaltyProgram, DiscAmount
FROM loyalty_rows
