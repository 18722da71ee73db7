WITH fuel_tickets AS (
    SELECT doc_id, site_id, first(FuelProductDesc ORDER BY line_no) AS FuelProductDesc
    FROM item_rows
    WHERE is_sale AND line_type = 'postFuel'
    GROUP BY ALL
),
shop AS (
    SELECT doc_id, sum(LineTot) AS amount
    FROM item_rows
    WHERE UPCNum IS NOT NULL AND coalesce(line_type, '') <> 'postFuel'
    GROUP BY ALL
)
SELECT
    site_id, FuelProductDesc, count(*) AS fuel_docs, count(shop.doc_id) AS shop_docs,
    count(shop.doc_id) / count(*) AS conversion, round(coalesce(sum(amount), 0), 2) AS shop_amount
FROM fuel_tickets LEFT JOIN shop USING (doc_id)
GROUP BY ALL
