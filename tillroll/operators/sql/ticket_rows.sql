-- One row per document, with the readings of its date text and its customer.
SELECT
    doc_id, site_id, loaded_at, trans,
    trans.trHeader.date AS date_text,
    substr(date_text, 1, 10) AS "Date",
    trans.trHeader.trTickNum.trSeq AS TxnNum,
    trans.type AS tranType,
    trans.trHeader.cashier.value AS CashierName,
    trans.trHeader.duration AS WaitTime,
    trans.trValue.trTotWTax AS Total,
    trans.trLines.trLine AS items,
    trans.trPaylines.trPayline AS payments,
    tranType IN ('refund sale', 'refund network sale') AS is_refund,
    NOT is_refund AND tranType <> 'void' AS is_sale,
    CASE WHEN regexp_full_match("Date", '\d{4}-\d\d-\d\d') THEN try_cast("Date" AS DATE) END AS real_day,
    CASE WHEN regexp_matches(date_text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast(substr(date_text, 1, 19) AS TIMESTAMP) END AS local_clock,
    CASE
        WHEN substr(date_text, 20) = 'Z' THEN local_clock
        WHEN regexp_full_match(substr(date_text, 20), '[+-]((0\d|1[0-7]):[0-5]\d|18:00)') THEN local_clock
            - to_hours(try_cast(substr(date_text, 20, 3) AS INTEGER))
            - to_minutes(try_cast(substr(date_text, 20, 1) || substr(date_text, 24) AS INTEGER))
    END AS utc_clock,
    list_filter(
        payments, lambda p: p.trpPayCode.value <> 'Change' AND p.trpCardInfo.trpcAccount IS NOT NULL
    )[1].trpCardInfo.trpcAccount AS customer_account
FROM pos_transactions
