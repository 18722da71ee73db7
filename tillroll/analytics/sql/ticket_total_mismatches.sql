WITH rung_up AS (
    SELECT doc_id, site_id, "Date", CashierName, Total, sum(LineTot) AS gross
    FROM item_rows
    WHERE is_sale AND Total IS NOT NULL
    GROUP BY ALL
    HAVING count(LineTot) = count(*)
),
given AS (
    SELECT doc_id, sum(DiscAmount) AS discount FROM loyalty_rows GROUP BY ALL
),
checked AS (
    SELECT
        * EXCLUDE (gross, discount),
        round(gross - coalesce(discount, 0), 2) AS net,
        Total - least(greatest(Total, least(net, net * 1.15::DOUBLE)), greatest(net, net * 1.15::DOUBLE)) AS unexplained
    FROM rung_up LEFT JOIN given USING (doc_id)
)
SELECT * FROM checked WHERE abs(unexplained) > 0.05::DOUBLE
