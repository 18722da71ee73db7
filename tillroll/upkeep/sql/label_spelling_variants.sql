WITH labels (field, spelling) AS (
    SELECT 'tranType', tranType FROM ticket_rows
    UNION ALL SELECT 'CashierName', CashierName FROM ticket_rows
    UNION ALL SELECT 'line_type', line_type FROM item_rows
    UNION ALL SELECT 'FuelProductDesc', FuelProductDesc FROM item_rows
    UNION ALL SELECT 'LoyaltyProgram', LoyaltyProgram FROM loyalty_rows
    UNION ALL SELECT 'MopName', unnest(payments).trpPayCode.value FROM ticket_rows
    UNION ALL SELECT 'CardType', unnest(payments).trpCardInfo.trpcCCName.value FROM ticket_rows
    UNION ALL SELECT 'EntryMethod', unnest(payments).trpCardInfo.trpcEntryMeth FROM ticket_rows
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(n_values) OVER alike AS n_usual
FROM (SELECT field, spelling, count(*) AS n_values FROM labels WHERE spelling IS NOT NULL GROUP BY ALL)
WINDOW alike AS (PARTITION BY field, nfc_normalize(lower(trim(spelling, ' '))) ORDER BY n_values DESC, spelling)
QUALIFY spelling <> usual_spelling
