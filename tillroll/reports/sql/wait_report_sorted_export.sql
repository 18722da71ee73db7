SELECT
    site_id,
    row_number() OVER (PARTITION BY site_id ORDER BY CashierName DESC NULLS LAST, "Date" DESC NULLS LAST) AS row_no,
    "Date", CashierName, AvgWaitTime
FROM average_wait_time_by_cashier
