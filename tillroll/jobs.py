"""Registry of jobs by name. Each job takes a SparkSession and the input table directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.analytics import (
    baskets,
    customers,
    fuel,
    losses,
    products,
    shelves,
    sites,
    sketches,
)
from tillroll.ingest import feed_schema, raw_feed, sheets, undeclared
from tillroll.models import (
    assessment,
    forecast,
    observations,
    quantity,
    robust,
    segments,
    waits,
)
from tillroll.reports import corrected, exports, programs, rebuild, run, stored, views
from tillroll.streaming import daily, feed, revised, ticket_time
from tillroll.streaming.job import StreamJob
from tillroll.upkeep import (
    audit,
    history,
    masking,
    refresh,
    resends,
    restatement,
    revisions,
    spellings,
    staging,
)

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Site reports": (
        programs.site_analysis_run,
        programs.current_reports_run,
        run.site_reports_run,
        stored.sales_by_upc_top,
        stored.sales_by_upc_bottom,
        stored.sales_by_category_top,
        stored.sales_by_category_bottom,
        stored.sales_by_department_top,
        stored.sales_by_department_bottom,
        stored.sales_by_fuel_product,
        stored.average_wait_time_by_cashier,
        stored.daily_sales_count,
        stored.average_transaction_amount,
        stored.sales_by_mop,
        stored.sales_by_card_type,
        stored.sales_by_entry_method,
        stored.discounts_by_loyalty_program,
        stored.recurring_customer_count,
    ),
    "Reruns and exports": (
        run.report_rerun_modes,
        rebuild.business_date_rebuild,
        exports.combine_site_reports,
        exports.wait_report_sorted_export,
        masking.masked_documents_export,
    ),
    "Corrected reports": (
        corrected.corrected_upc_ranking,
        corrected.corrected_category_ranking,
        corrected.corrected_department_ranking,
        corrected.daily_totals_without_refunds,
        corrected.payment_ticket_counts,
        corrected.repeat_customers_masked,
    ),
    "Flat lines": (
        views.ticket_headers_view,
        views.item_lines_view,
        views.non_refund_sales_view,
        views.payment_lines_view,
        views.loyalty_lines_view,
        views.distinct_business_dates,
        views.sql_views_department_payments,
        views.sql_views_nested_columns,
    ),
    "Loading": (
        raw_feed.raw_feed_load,
        feed_schema.raw_feed_inferred_load,
        feed_schema.raw_feed_schema_profile,
        undeclared.sql_undeclared_fields,
        sheets.demand_sheets_load,
    ),
    "Upkeep": (
        audit.document_quality_audit,
        spellings.label_spelling_variants,
        restatement.load_delay_profile,
        restatement.restated_daily_totals,
        resends.resent_tickets_dedup,
        revisions.revisions_merge,
        history.document_version_history,
        refresh.late_documents_refresh,
        staging.line_tables_staging,
    ),
    "Sites and fuel": (
        sites.daily_site_scorecard,
        sites.daily_revenue_trend,
        sites.hourly_traffic_profile,
        sites.ticket_sequence_gaps,
        sketches.approx_wait_percentiles,
        fuel.fuel_price_trend,
        fuel.fuel_shop_conversion,
        fuel.loyalty_program_effect,
    ),
    "Products": (
        products.chain_upc_extremes,
        products.department_category_rollup,
        products.top_seller_streaks,
        products.upc_abc_classes,
        shelves.product_catalog,
        shelves.shelf_price_history,
        shelves.product_stockouts,
        baskets.basket_pair_affinity,
        baskets.frequent_item_sets,
        sketches.approx_frequent_upcs,
    ),
    "Customers": (
        customers.customer_value_profile,
        customers.customer_cohort_retention,
        sketches.approx_distinct_customers,
        segments.customer_segments,
    ),
    "Loss prevention": (
        losses.cashier_exception_rates,
        losses.card_entry_mix,
        losses.refund_sale_matching,
        losses.card_velocity_alerts,
        losses.ticket_total_mismatches,
    ),
    "Models": (
        quantity.quantity_regression_run,
        quantity.quantity_model_scoring,
        observations.demand_table_from_documents,
        observations.demand_training_set,
        assessment.quantity_model_fit,
        assessment.quantity_model_per_site,
        assessment.quantity_model_cross_validation,
        robust.robust_quantity_fit,
        forecast.department_demand_forecast,
        waits.cashier_adjusted_wait,
    ),
    "Streams, replayed from the stored tables": (
        daily.stream_daily_totals,
        daily.stream_payment_reports,
        daily.stream_upc_top,
        feed.stream_raw_fuel_sales,
        ticket_time.stream_wait_windows,
        ticket_time.stream_card_visits,
        revised.stream_revised_totals,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}

STREAMS: dict[str, type[StreamJob]] = {
    "daily-totals": daily.DailyTotals,
    "payment-reports": daily.PaymentReports,
    "top-products": daily.TopProducts,
    "fuel-from-feed": feed.FuelFromFeed,
    "wait-windows": ticket_time.WaitWindows,
    "card-visits": ticket_time.CardVisits,
    "revised-totals": revised.RevisedTotals,
}
