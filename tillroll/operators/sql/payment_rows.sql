-- One row per payment, without change handed back.
SELECT
    * EXCLUDE (line),
    line.trpPayCode.value AS MopName, line.trpCardInfo.trpcCCName.value AS CardType,
    line.trpCardInfo.trpcEntryMeth AS EntryMethod, line.trpCardInfo.trpcAccount AS CustCardNumber
FROM (
    SELECT
        * EXCLUDE (trans, items, payments),
        unnest(payments) AS line, generate_subscripts(payments, 1)::INTEGER AS pay_no
    FROM ticket_rows
)
WHERE MopName <> 'Change'
