WITH measures (collection, site_id, measure) AS (
    SELECT 'salesByUpcTop', site_id, "Count" FROM sales_by_upc_top
    UNION ALL SELECT 'salesByUpcBottom', site_id, "Count" FROM sales_by_upc_bottom
    UNION ALL SELECT 'salesByCategoryTop', site_id, "Count" FROM sales_by_category_top
    UNION ALL SELECT 'salesByCategoryBottom', site_id, "Count" FROM sales_by_category_bottom
    UNION ALL SELECT 'salesByDepartmentTop', site_id, "Count" FROM sales_by_department_top
    UNION ALL SELECT 'salesByDepartmentBottom', site_id, "Count" FROM sales_by_department_bottom
    UNION ALL SELECT 'salesByFuelProduct', site_id, Volume FROM sales_by_fuel_product
    UNION ALL SELECT 'averageWaitTimeByCashier', site_id, AvgWaitTime FROM average_wait_time_by_cashier
    UNION ALL SELECT 'dailySalesCount', site_id, TxnCount FROM daily_sales_count
    UNION ALL SELECT 'averageTransactionAmount', site_id, AvgAmount FROM average_transaction_amount
    UNION ALL SELECT 'salesByMOP', site_id, "Count" FROM sales_by_mop
    UNION ALL SELECT 'salesByCardType', site_id, "Count" FROM sales_by_card_type
    UNION ALL SELECT 'salesByEntryMethod', site_id, "Count" FROM sales_by_entry_method
    UNION ALL SELECT 'discountsByLoyaltyProgram', site_id, DiscAmount FROM discounts_by_loyalty_program
    UNION ALL SELECT 'recurringCustomerCount', site_id, "Count" FROM recurring_customer_count
),
expected AS (
    SELECT site_id, unnest([
        'salesByUpcTop', 'salesByUpcBottom', 'salesByCategoryTop', 'salesByCategoryBottom',
        'salesByDepartmentTop', 'salesByDepartmentBottom', 'salesByFuelProduct', 'averageWaitTimeByCashier',
        'dailySalesCount', 'averageTransactionAmount', 'salesByMOP', 'salesByCardType', 'salesByEntryMethod',
        'discountsByLoyaltyProgram', 'recurringCustomerCount'
    ]) AS collection
    FROM (SELECT DISTINCT site_id FROM pos_transactions)
)
SELECT
    site_id, collection, site_id || 'ResultsDB' AS results_db,
    count(measures.site_id) AS n_rows, sum(measure) AS measure_sum
FROM expected LEFT JOIN measures USING (site_id, collection)
GROUP BY ALL
