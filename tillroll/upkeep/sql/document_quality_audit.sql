WITH checked AS (
    SELECT
        site_id,
        tranType IS NULL AS no_type,
        real_day IS NULL AS bad_date,
        TxnNum IS NULL AS no_ticket_number,
        Total IS NULL AS no_total,
        WaitTime IS NULL OR WaitTime < 0 AS bad_duration,
        len(list_filter(items, lambda l: l.trlQty IS NULL)) > 0 AS no_quantity,
        len(list_filter(items, lambda l: l.trlDept.number IS NULL)) > 0 AS no_department,
        len(list_filter(
            items,
            lambda l: l.type = 'postFuel' AND (l.trlFuel.fuelProd.value IS NULL OR l.trlFuel.fuelVolume IS NULL)
        )) > 0 AS fuel_incomplete,
        len(list_filter(payments, lambda p: p.trpPayCode.value IS NULL)) > 0 AS no_pay_code
    FROM ticket_rows
)
SELECT site_id, rule, count(*) AS n_docs, count(*) FILTER (failed) AS n_failed
FROM checked UNPIVOT INCLUDE NULLS (failed FOR rule IN (COLUMNS(* EXCLUDE (site_id))))
GROUP BY ALL
