SELECT site_id, "Date", FuelProductDesc, sum(abs(LineTot)) AS Amount, sum(abs(Volume)) AS Volume
FROM item_rows
WHERE line_type = 'postFuel'
GROUP BY ALL
HAVING Amount > 0
