WITH labelled (view_name, site_id, label, has_struct, measure) AS (
    SELECT 'itemlines', site_id, DeptNum, has_dept, LineTot FROM item_rows
    UNION ALL
    SELECT 'nonRefundSales', site_id, CategoryNum, has_cat, Qty FROM item_rows WHERE tranType IS NOT NULL
    UNION ALL
    SELECT 'paymentlines', site_id, line.trpCardInfo.trpcCCName.value, line.trpCardInfo IS NOT NULL, NULL
    FROM (SELECT site_id, unnest(payments) AS line FROM ticket_rows)
    WHERE line.trpPayCode.value <> 'Change'
    UNION ALL
    SELECT 'loyaltyItemlines', site_id, entry.programID, entry IS NOT NULL, entry.PPGTotDisc
    FROM (SELECT site_id, unnest(discounts) AS entry FROM item_rows)
)
SELECT
    view_name, site_id, label, count(*) AS n_rows, count(*) FILTER (has_struct) AS n_structs,
    round(sum(measure), 2) AS measure_sum
FROM labelled
GROUP BY ALL
