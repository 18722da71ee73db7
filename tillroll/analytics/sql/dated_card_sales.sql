SELECT customer_account AS CustCardNumber, site_id, real_day, Total
FROM ticket_rows
WHERE is_sale AND real_day IS NOT NULL AND customer_account IS NOT NULL
