"""Registry of jobs by name. Each takes a SparkSession and an input directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.models import (
    delivery_time,
    demand,
    purchase_intent,
    recommendations,
    segments,
)
from tallyhouse.plans import (
    builds,
    daily,
    exports,
    landed,
    load_findings,
    loads,
    order_changes,
    warehouse_queries,
)
from tallyhouse.quality import feed_checks, labels, screening, staging_checks
from tallyhouse.reports import (
    affinity,
    buyers,
    categories,
    delivery,
    estimates,
    key_questions,
    order_timing,
    payments,
    sales,
    slicing,
    visits,
)
from tallyhouse.streaming import ingest, live_sales, running_totals

_ALL_JOBS = (
    loads.load_users_csv,
    loads.load_sellers_csv,
    loads.load_products_csv,
    loads.load_orders_csv,
    loads.load_order_items_csv,
    loads.load_payments_csv,
    loads.load_feedback_csv,
    loads.load_sessions_csv,
    loads.load_users_json,
    loads.load_sellers_json,
    loads.load_products_json,
    loads.load_orders_json,
    loads.load_order_items_json,
    loads.load_payments_json,
    loads.load_feedback_json,
    loads.load_all_feeds,
    load_findings.load_conflicts,
    load_findings.load_faults_by_column,
    load_findings.retry_failed_load,
    landed.load_landed_feeds,
    landed.read_landed_csv,
    landed.read_landed_json,
    builds.create_warehouse_tables,
    builds.rebuild_warehouse,
    builds.add_placeholder_members,
    warehouse_queries.query_warehouse,
    warehouse_queries.warehouse_sql,
    builds.build_dim_user,
    builds.build_dim_seller,
    builds.build_dim_product,
    builds.build_dim_order,
    builds.build_dim_time,
    builds.build_fact_payment,
    builds.build_fact_feedback,
    builds.build_fact_sales,
    builds.build_dim_sessions,
    builds.extend_calendar,
    builds.refresh_sales_incremental,
    daily.feeds_to_answers,
    exports.export_payments_to_database,
    exports.export_dashboard_extract,
    exports.publish_warehouse_to_database,
    order_changes.archive_changed_columns,
    order_changes.merge_latest_orders,
    order_changes.order_version_history,
    feed_checks.rejected_records,
    feed_checks.truncation_warnings,
    feed_checks.feed_schema_drift,
    feed_checks.check_primary_keys,
    feed_checks.reconcile_feedback_channels,
    labels.unify_labels,
    screening.approx_staged_screen,
    screening.review_sample,
    staging_checks.check_foreign_keys,
    staging_checks.rebuild_dropped_rows,
    staging_checks.fingerprint_audit,
    staging_checks.staging_profile,
    staging_checks.late_arriving_rows,
    key_questions.peak_season,
    key_questions.peak_month,
    key_questions.payment_mix,
    affinity.products_bought_together,
    affinity.product_families,
    affinity.product_centrality,
    buyers.buyer_value_segments,
    buyers.cohort_retention,
    buyers.purchase_frequency_by_state,
    categories.category_seasonality,
    categories.top_categories,
    categories.category_shape_similarity,
    categories.fall_growth_targets,
    delivery.delivery_by_state,
    delivery.fulfilment_step_times,
    delivery.shipping_routes,
    delivery.open_orders_daily,
    delivery.feedback_by_delay,
    estimates.approx_distinct_buyers,
    estimates.approx_delivery_quantiles,
    estimates.approx_heavy_hitters,
    order_timing.orders_by_hour,
    order_timing.orders_in_calendar_order,
    order_timing.daily_order_spikes,
    payments.installment_profile,
    payments.payment_reconciliation,
    sales.monthly_revenue_trend,
    sales.product_revenue_ranking,
    sales.seller_scorecard,
    slicing.slice_sales,
    visits.session_conversion,
    delivery_time.delivery_time_model,
    demand.category_demand_forecast,
    purchase_intent.purchase_intent_model,
    recommendations.product_recommendations,
    segments.session_segments,
    ingest.stream_ingest_orders,
    live_sales.stream_sales_lines,
    running_totals.stream_hourly_orders,
    running_totals.stream_payment_mix,
    running_totals.stream_order_status,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
