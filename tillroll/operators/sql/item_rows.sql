-- One row per element of a document's item list.
SELECT
    * EXCLUDE (line),
    line.type AS line_type, line.trlUPC AS UPCNum, line.trlDesc AS UPCDesc,
    line.trlDept.number AS DeptNum, line.trlDept.value AS DeptDesc, line.trlDept IS NOT NULL AS has_dept,
    line.trlCat.number AS CategoryNum, line.trlCat.value AS CategoryDesc, line.trlCat IS NOT NULL AS has_cat,
    line.trlQty AS Qty, line.trlLineTot AS LineTot,
    line.trlFuel.fuelProd.value AS FuelProductDesc, line.trlFuel.fuelVolume AS Volume,
    line.trloPPGDisc AS discounts
FROM (
    SELECT * EXCLUDE (trans, items, payments), unnest(items) AS line, generate_subscripts(items, 1)::INTEGER AS line_no
    FROM ticket_rows
)
