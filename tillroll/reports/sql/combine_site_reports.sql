SELECT
    *,
    count(*) OVER chain AS n_sites,
    sum(Volume) OVER chain AS chain_volume,
    Volume / nullif(chain_volume, 0) AS volume_share
FROM sales_by_fuel_product
WINDOW chain AS (PARTITION BY "Date", FuelProductDesc)
