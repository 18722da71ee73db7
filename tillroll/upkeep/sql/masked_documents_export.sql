SELECT
    doc_id, site_id, loaded_at,
    if(CashierName = '', '', sha256('example-secret' || CashierName)) AS CashierName,
    [
        if(account = '', '', sha256('example-secret' || account))
        FOR account IN [line.trpCardInfo.trpcAccount FOR line IN payments]
    ] AS accounts,
    Total,
    len(items)::INTEGER AS n_lines
FROM ticket_rows
