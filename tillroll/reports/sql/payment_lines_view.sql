SELECT doc_id, pay_no, site_id, "Date", tranType, MopName, CardType, EntryMethod, CustCardNumber
FROM payment_rows
