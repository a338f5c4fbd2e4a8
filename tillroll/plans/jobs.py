"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

A job reads the raw tables (``shop_orders``, ``order_lines``,
``purchase_orders``, ``dq_rules``) under ``raw_root``, runs one warehouse step
and returns its result as a DataFrame. Jobs that publish a table write it under
``target`` (by default a fresh folder inside the cluster's shared
``spark.checkpoint.dir``) with overwrite semantics and return it read back.

The load time and run id come from the session settings ``tillroll.as_of`` and
``tillroll.run_id`` when present, so one setting stamps a whole run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from tillroll.functions.columns import as_datetime
from tillroll.operators import approx, baskets, cleanse, customers, generate, marts, quality, reports, stock
from tillroll.operators import dimensions as dims
from tillroll.operators.facts import ORDER_SPREAD
from tillroll.operators.keys import with_surrogate_key
from tillroll.operators.sold import sold_lines, stored_orders
from tillroll.plans import incremental, quality_history, refresh
from tillroll.plans.star import build_star, row_counts
from tillroll.plans.star import marts_refresh as _marts_refresh
from tillroll.plans.star import star_schema_build as _star_schema_build
from tillroll.sources.schemas import MART_TABLES, QUALITY_LOG
from tillroll.sources import loads
from tillroll.streaming import daily_sales as streaming_daily
from tillroll.streaming import enriched_lines
from tillroll.streaming import ingest as streaming_ingest
from tillroll.streaming import order_quality as streaming_quality
from tillroll.sources.tables import new_run_dir, parquet_source, read_raw, replace_table, stored, table_path

# Load time of the raw extract when the session names none.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def run_as_of(spark: SparkSession) -> dt.datetime:
    value = spark.conf.get("tillroll.as_of", None)
    return as_datetime(value) if value else DEFAULT_AS_OF


def run_id_for_time(as_of: dt.datetime) -> str:
    return f"run-{as_of:%Y%m%dT%H%M%S}"


def run_id_for(spark: SparkSession, as_of: dt.datetime) -> str:
    """The session's run id, or one derived from the load time so reruns stamp identical rows."""
    return spark.conf.get("tillroll.run_id", None) or run_id_for_time(as_of)


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or new_run_dir(spark, name)


def _publish(spark: SparkSession, df: DataFrame, target: str | None, name: str, schema=None) -> DataFrame:
    """Write ``df`` as table ``name`` under ``target`` (replacing it) and return it read back."""
    path = table_path(_target(spark, target, name), name)
    replace_table(df, path, schema)
    return spark.read.parquet(path)


def _star(spark: SparkSession, raw_root: str):
    as_of = run_as_of(spark)
    raw = read_raw(spark, raw_root)
    return raw, build_star(spark, raw, as_of), as_of


# ---------------------------------------------------------------- cleansing


def valid_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    return cleanse.valid_orders(read_raw(spark, raw_root)["shop_orders"], run_as_of(spark))


def valid_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    return cleanse.valid_sales(read_raw(spark, raw_root)["order_lines"])


def valid_purchases(spark: SparkSession, raw_root: str) -> DataFrame:
    return cleanse.valid_purchases(read_raw(spark, raw_root)["purchase_orders"])


def rejected_orders_quarantine(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    rejected = cleanse.rejected_orders(read_raw(spark, raw_root)["shop_orders"], run_as_of(spark))
    return _publish(spark, rejected, target, "quarantine_orders")


def rejected_sales_quarantine(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    raw = read_raw(spark, raw_root)
    rejected = cleanse.rejected_sales(raw["order_lines"], stored_orders(raw["shop_orders"], run_as_of(spark)))
    return _publish(spark, rejected, target, "quarantine_sales")


def rejected_purchases_quarantine(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    raw, star, _ = _star(spark, raw_root)
    rejected = cleanse.rejected_purchases(raw["purchase_orders"], star["dim_product"], star["dim_store"])
    return _publish(spark, rejected, target, "quarantine_purchases")


# ---------------------------------------------------------------- quality


def _checks(spark: SparkSession, raw_root: str, rules) -> DataFrame:
    return quality.run_checks(read_raw(spark, raw_root), rules, run_as_of(spark))


def null_checks(spark: SparkSession, raw_root: str) -> DataFrame:
    return _checks(spark, raw_root, quality.NULL_CHECKS)


def range_checks(spark: SparkSession, raw_root: str) -> DataFrame:
    return _checks(spark, raw_root, quality.RANGE_CHECKS)


def future_date_check(spark: SparkSession, raw_root: str) -> DataFrame:
    return _checks(spark, raw_root, quality.FUTURE_DATE_CHECKS).select("failed_records", "total_records")


def allowed_value_checks(spark: SparkSession, raw_root: str) -> DataFrame:
    return _checks(spark, raw_root, quality.ALLOWED_VALUE_CHECKS)


def duplicate_key_check(spark: SparkSession, raw_root: str) -> DataFrame:
    return _checks(spark, raw_root, quality.DUPLICATE_KEY_CHECKS)


def orphan_reference_check(spark: SparkSession, raw_root: str) -> DataFrame:
    return _checks(spark, raw_root, quality.ORPHAN_CHECKS).select("failed_records", "total_records")


def _audit_log(spark: SparkSession, raw_root: str) -> DataFrame:
    as_of = run_as_of(spark)
    raw = read_raw(spark, raw_root)
    return quality.quality_audit(raw, raw["dq_rules"], run_id_for(spark, as_of), as_of)


def quality_audit(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Grade the declared rules and write the quality log, replacing the previous run's log."""
    return _publish(spark, _audit_log(spark, raw_root), target, "quality_log", QUALITY_LOG)


def quality_status_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    as_of = run_as_of(spark)
    return quality.status_summary(_audit_log(spark, raw_root), run_id_for(spark, as_of))


def quality_type_status_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.type_status_summary(_audit_log(spark, raw_root))


def quality_log_history(spark: SparkSession, raw_root: str, target: str | None = None, months: int = 12) -> DataFrame:
    """Audit the raw tables as they stood at the start of each month and keep every run's log."""
    raw = read_raw(spark, raw_root)
    rules = raw.pop("dq_rules")
    path = table_path(_target(spark, target, "quality_history"), "quality_log")
    runs = [(run_id_for_time(start), start) for start in quality_history.month_starts(run_as_of(spark), months)]
    quality_history.audit_runs(raw, rules, runs, path)
    return quality_history.read_history(spark, path)


# ---------------------------------------------------------------- star schema


def date_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    return dims.dim_date(spark, run_as_of(spark))


def customer_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    return dims.dim_customer(read_raw(spark, raw_root)["shop_orders"], run_as_of(spark))


def product_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    return dims.dim_product(read_raw(spark, raw_root)["order_lines"])


def supplier_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    return dims.dim_supplier(read_raw(spark, raw_root)["purchase_orders"])


def store_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = read_raw(spark, raw_root)
    return dims.dim_store(raw["shop_orders"], raw["order_lines"])


def surrogate_key_assign(spark: SparkSession, raw_root: str) -> DataFrame:
    """One dense key per raw order row, repeats included, independent of partitioning."""
    orders = read_raw(spark, raw_root)["shop_orders"]
    return with_surrogate_key(orders, "order_key", "order_id", spread=ORDER_SPREAD).select("order_id", "order_key")


def order_facts(spark: SparkSession, raw_root: str) -> DataFrame:
    return _star(spark, raw_root)[1]["fact_orders"]


def sale_facts(spark: SparkSession, raw_root: str) -> DataFrame:
    return _star(spark, raw_root)[1]["fact_sales"]


def purchase_facts(spark: SparkSession, raw_root: str) -> DataFrame:
    return _star(spark, raw_root)[1]["fact_purchases"]


def star_schema_build(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Write the five dimensions and three facts; return their row counts."""
    as_of = run_as_of(spark)
    return _star_schema_build(spark, read_raw(spark, raw_root), _target(spark, target, "silver"), as_of)


# ---------------------------------------------------------------- marts


def _mart(spark: SparkSession, raw_root: str, name: str, build, target: str | None) -> DataFrame:
    _, star, as_of = _star(spark, raw_root)
    return _publish(spark, build(star, as_of), target, name, MART_TABLES.get(name))


def daily_sales_summary(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    return _mart(spark, raw_root, "mv_daily_sales_summary",
                 lambda s, a: marts.daily_sales_summary(s["fact_sales"], s["fact_orders"], s["dim_date"], a), target)


def daily_sales_summary_order_grain(spark: SparkSession, raw_root: str) -> DataFrame:
    _, s, as_of = _star(spark, raw_root)
    return marts.daily_sales_summary(s["fact_sales"], s["fact_orders"], s["dim_date"], as_of, order_grain=True)


def monthly_revenue(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    return _mart(spark, raw_root, "mv_monthly_revenue",
                 lambda s, a: marts.monthly_revenue(s["fact_sales"], s["dim_date"], s["dim_product"], a), target)


def customer_lifetime_value(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    return _mart(spark, raw_root, "mv_customer_lifetime_value",
                 lambda s, a: marts.customer_lifetime_value(s["fact_orders"], s["dim_customer"], s["dim_date"], a),
                 target)


def product_sales_totals(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    return _mart(spark, raw_root, "mv_top_products",
                 lambda s, a: marts.product_sales_totals(s["fact_sales"], s["dim_product"], a), target)


def store_performance(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    return _mart(spark, raw_root, "mv_store_performance",
                 lambda s, a: marts.store_performance(s["fact_orders"], s["dim_store"], s["fact_sales"], a), target)


def store_performance_order_grain(spark: SparkSession, raw_root: str) -> DataFrame:
    _, s, as_of = _star(spark, raw_root)
    return marts.store_performance(s["fact_orders"], s["dim_store"], s["fact_sales"], as_of, order_grain=True)


def supplier_performance(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    return _mart(spark, raw_root, "mv_supplier_performance",
                 lambda s, a: marts.supplier_performance(s["fact_purchases"], s["dim_supplier"], a), target)


def sales_vs_purchases(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    return _mart(spark, raw_root, "mv_sales_vs_purchases",
                 lambda s, a: marts.sales_vs_purchases(s["fact_sales"], s["fact_purchases"], s["dim_date"],
                                                       s["dim_product"], a), target)


def marts_refresh(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Build and write the star schema, then rebuild and write the seven marts from it."""
    as_of = run_as_of(spark)
    root = _target(spark, target, "warehouse")
    _star_schema_build(spark, read_raw(spark, raw_root), root + "/silver", as_of)
    return _marts_refresh(spark, root + "/silver", root + "/semantic", as_of)


# ---------------------------------------------------------------- reports


def duplicate_orders_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.duplicate_orders_report(read_raw(spark, raw_root)["shop_orders"])


def orphan_order_ids(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = read_raw(spark, raw_root)
    return reports.orphan_order_ids(raw["order_lines"], raw["shop_orders"])


def top_products_by_revenue(spark: SparkSession, raw_root: str, k: int = 10) -> DataFrame:
    _, s, as_of = _star(spark, raw_root)
    return reports.top_products_by_revenue(marts.product_sales_totals(s["fact_sales"], s["dim_product"], as_of), k)


def ltv_tier_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    _, s, as_of = _star(spark, raw_root)
    return reports.ltv_tier_counts(
        marts.customer_lifetime_value(s["fact_orders"], s["dim_customer"], s["dim_date"], as_of))


def supplier_delivery_lateness(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.supplier_delivery_lateness(valid_purchases(spark, raw_root))


def margin_by_category_month(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.margin_by_category_month(sales_vs_purchases(spark, raw_root))


def customer_cohort_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.customer_cohort_retention(valid_orders(spark, raw_root).filter("store_id IS NOT NULL"), run_as_of(spark))


def revenue_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    _, s, as_of = _star(spark, raw_root)
    return reports.revenue_reconciliation(
        marts.daily_sales_summary(s["fact_sales"], s["fact_orders"], s["dim_date"], as_of),
        marts.monthly_revenue(s["fact_sales"], s["dim_date"], s["dim_product"], as_of),
        marts.sales_vs_purchases(s["fact_sales"], s["fact_purchases"], s["dim_date"], s["dim_product"], as_of),
        s["fact_sales"], s["dim_date"],
    )


def facts_outside_calendar(spark: SparkSession, raw_root: str) -> DataFrame:
    _, s, _ = _star(spark, raw_root)
    return reports.facts_outside_calendar(s["fact_orders"], s["fact_sales"], s["fact_purchases"], s["dim_date"])


def latest_order_versions(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.latest_order_versions(read_raw(spark, raw_root)["shop_orders"])


def product_attribute_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.product_attribute_conflicts(read_raw(spark, raw_root)["order_lines"])


def net_amount_recompute(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.net_amount_recompute(read_raw(spark, raw_root)["order_lines"])


def total_cost_recompute(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.total_cost_recompute(read_raw(spark, raw_root)["purchase_orders"])


def table_row_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Row count of each raw table, as checked after each layer is loaded."""
    return row_counts(read_raw(spark, raw_root))


# ---------------------------------------------------------------- stock, baskets, customers


def _sold(raw, as_of) -> DataFrame:
    return sold_lines(raw["order_lines"], raw["shop_orders"], as_of)


def cost_of_goods_sold(spark: SparkSession, raw_root: str) -> DataFrame:
    raw, as_of = read_raw(spark, raw_root), run_as_of(spark)
    return stock.cost_of_goods_sold(_sold(raw, as_of), raw["purchase_orders"], as_of)


def daily_stock_levels(spark: SparkSession, raw_root: str) -> DataFrame:
    raw, as_of = read_raw(spark, raw_root), run_as_of(spark)
    return stock.daily_stock_levels(_sold(raw, as_of), raw["purchase_orders"], as_of)


def sales_at_last_cost(spark: SparkSession, raw_root: str) -> DataFrame:
    return stock.sales_at_last_cost(valid_sales(spark, raw_root), read_raw(spark, raw_root)["purchase_orders"])


def revenue_subtotals(spark: SparkSession, raw_root: str) -> DataFrame:
    raw, as_of = read_raw(spark, raw_root), run_as_of(spark)
    return reports.revenue_subtotals(_sold(raw, as_of), raw["order_lines"], as_of)


def products_bought_together(spark: SparkSession, raw_root: str) -> DataFrame:
    return baskets.products_bought_together(_sold(read_raw(spark, raw_root), run_as_of(spark)))


def customer_tier_history(spark: SparkSession, raw_root: str) -> DataFrame:
    return customers.customer_tier_history(read_raw(spark, raw_root)["shop_orders"], run_as_of(spark))


def active_customers_by_period(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store a summary of each day's customers, then answer every span from the summaries."""
    as_of = run_as_of(spark)
    summaries = stored(customers.daily_customers(read_raw(spark, raw_root)["shop_orders"], as_of), "daily_customers")
    return customers.active_customers_by_period(summaries, as_of)


# ---------------------------------------------------------------- approximate


def daily_distinct_orders_approx(spark: SparkSession, raw_root: str) -> DataFrame:
    _, s, _ = _star(spark, raw_root)
    return approx.daily_distinct_orders_approx(s["fact_sales"], s["dim_date"])


def product_order_count_approx(spark: SparkSession, raw_root: str) -> DataFrame:
    _, s, _ = _star(spark, raw_root)
    return approx.product_order_count_approx(s["fact_sales"], s["dim_product"])


def supplier_delivery_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    _, s, _ = _star(spark, raw_root)
    return approx.supplier_delivery_quantiles(s["fact_purchases"])


# ---------------------------------------------------------------- loads, generation, refresh


def _raw_source(spark: SparkSession, raw_root: str, table: str) -> str:
    return parquet_source(spark, raw_root, table)


def shop_orders_load(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Load the delivered order files into the raw orders table (declared schema, no NULL order_id)."""
    path = table_path(_target(spark, target, "raw"), "shop_orders")
    return loads.load_raw_table(spark, _raw_source(spark, raw_root, "shop_orders"), "shop_orders", path)


def order_lines_load(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    path = table_path(_target(spark, target, "raw"), "order_lines")
    return loads.load_raw_table(spark, _raw_source(spark, raw_root, "order_lines"), "order_lines", path)


def purchase_orders_load(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    path = table_path(_target(spark, target, "raw"), "purchase_orders")
    return loads.load_raw_table(spark, _raw_source(spark, raw_root, "purchase_orders"), "purchase_orders", path)


def _sizes(spark: SparkSession, raw_root: str) -> dict[str, int]:
    """Row counts of the raw tables, which size generated tables like the delivered ones."""
    counts = table_row_counts(spark, raw_root).collect()
    return {r["table_name"]: int(r["row_count"]) for r in counts}


def generate_orders(spark: SparkSession, raw_root: str, seed: int = 42) -> DataFrame:
    """Synthetic orders, as many as the delivered order table holds."""
    n = _sizes(spark, raw_root)["shop_orders"]
    return generate.generate_orders(spark, run_as_of(spark), n, seed)


def generate_sales(spark: SparkSession, raw_root: str, seed: int = 42) -> DataFrame:
    sizes = _sizes(spark, raw_root)
    return generate.generate_sales(spark, run_as_of(spark), sizes["order_lines"], sizes["shop_orders"], seed)


def generate_purchases(spark: SparkSession, raw_root: str, seed: int = 42) -> DataFrame:
    n = _sizes(spark, raw_root)["purchase_orders"]
    return generate.generate_purchases(spark, run_as_of(spark), n, seed)


def inject_defects(spark: SparkSession, raw_root: str, seed: int = 42) -> DataFrame:
    """The delivered orders with independent random defects injected."""
    return generate.inject_defects(read_raw(spark, raw_root)["shop_orders"], run_as_of(spark), seed)


def raw_layer_generate(spark: SparkSession, raw_root: str, target: str | None = None, seed: int = 42) -> DataFrame:
    """Generate and write a raw layer as large as the delivered one; report row counts."""
    sizes = _sizes(spark, raw_root)
    return refresh.raw_layer_generate(
        spark, _target(spark, target, "raw"), run_as_of(spark), seed,
        sizes["shop_orders"], sizes["order_lines"], sizes["purchase_orders"],
    )


def warehouse_refresh(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Audit, star schema and marts from the raw tables with one load time; 16 row counts."""
    as_of = run_as_of(spark)
    return refresh.warehouse_refresh(spark, read_raw(spark, raw_root), _target(spark, target, "warehouse"),
                                     as_of, run_id_for(spark, as_of))


# ---------------------------------------------------------------- streaming


def _await(started) -> None:
    for q in started if isinstance(started, list) else [started]:
        q.awaitTermination()


def order_lines_stream_ingest(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Ingest the sales-line files present now into a raw sales table; return that table."""
    root = _target(spark, target, "lines_ingest")
    _await(streaming_ingest.order_lines_stream_ingest(
        spark, raw_root, root + "/order_lines", root + "/order_lines_quarantine", root + "/checkpoint"))
    return spark.read.parquet(root + "/order_lines")


def order_lines_stream_dedup(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Ingest the sales-line files present now, each distinct line once; return the table."""
    root = _target(spark, target, "lines_dedup")
    _await(streaming_ingest.order_lines_stream_dedup(spark, raw_root, root + "/order_lines", root + "/checkpoint"))
    return spark.read.parquet(root + "/order_lines")


def daily_sales_stream(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Maintain the daily mart from the sales-line stream until the files present now are done."""
    as_of = run_as_of(spark)
    root = _target(spark, target, "daily_stream")
    orders = read_raw(spark, raw_root)["shop_orders"]
    _await(streaming_daily.daily_sales_stream(spark, raw_root, orders, root + "/mv_daily_sales_summary",
                                              root + "/state", as_of))
    return streaming_daily.read_daily_mart(spark, root + "/mv_daily_sales_summary")


def order_lines_enriched_stream(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Pair the lines and orders present now; return each line with its order's latest version."""
    root = _target(spark, target, "enriched_lines")
    _await(enriched_lines.order_lines_enriched_stream(spark, raw_root, root + "/pairs", root + "/checkpoint"))
    return enriched_lines.enriched_lines(spark, root + "/pairs")


def order_quality_stream(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Running order-rule failure counts over the order files present now."""
    as_of = run_as_of(spark)
    root = _target(spark, target, "order_quality")
    rules = read_raw(spark, raw_root)["dq_rules"]
    _await(streaming_quality.order_quality_stream(spark, raw_root, rules, root, as_of))
    return streaming_quality.order_quality_counts(spark, rules, root)


# ---------------------------------------------------------------- incremental


def customer_dimension_merge(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Merge the daily order batches not yet applied into the customer dimension kept under ``target``."""
    return incremental.customer_dimension_merge(
        spark, read_raw(spark, raw_root)["shop_orders"], _target(spark, target, "customer_merge"), run_as_of(spark))


def incremental_warehouse_refresh(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Apply the daily raw batches not yet applied to the star schema and marts kept under ``target``."""
    raw = read_raw(spark, raw_root)
    return incremental.incremental_warehouse_refresh(
        spark, raw, _target(spark, target, "incremental"), run_as_of(spark))
