"""Incremental merges of newly loaded raw rows into the warehouse.

Raw tables grow between runs, and rows may arrive late, for any load date. A run
compares each table's rows per load date (number and checksum) with what the runs
before it saw, looks only at dates that changed, and applies the rows it has not
kept yet. Tables are tracked separately, so one that is delivered late loses
nothing. When the load time (``as_of``) moves on, orders that were dated in the
future are tested again and every stamp is renewed.

Dimensions and marts get a new version per run; facts are kept in one folder per
run. A run is recorded after everything is written, and every write is a
deterministic function of the raw rows and the previous version, so a run that
stopped half way is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll.functions.columns import (
    CITIES,
    CUSTOMER_SEGMENTS,
    PAYMENT_TERMS,
    STORE_REGIONS,
    STORE_TYPES,
    SUPPLIER_COUNTRIES,
    as_datetime,
    as_of_lit,
    date_key,
    mean_money,
    ntz_lit,
    pick,
)
from tillroll.operators import dimensions as dims
from tillroll.operators.cleanse import valid_orders, valid_purchases, valid_sales
from tillroll.operators.dimensions import OPEN_END, subcategory
from tillroll.operators.keys import with_surrogate_key
from tillroll.plans.star import build_marts, row_counts
from tillroll.sources.schemas import DIM_CUSTOMER, MART_TABLES, STAR_TABLES
from tillroll.sources.tables import path_exists

# Batch date of rows without a load time: before every real batch.
UNDATED_BATCH = dt.date(1900, 1, 1)
# Hash buckets per load date when numbering new customers.
MERGE_BUCKETS = 1024


def batch_date(col: str = "ingested_at") -> F.Column:
    return F.coalesce(F.to_date(col), F.lit(UNDATED_BATCH))


def _batch_day(col: str | F.Column) -> F.Column:
    """Days since the undated batch: a small non-negative integer that orders batches."""
    return F.datediff(F.col(col) if isinstance(col, str) else col, F.lit(UNDATED_BATCH))


def merge_customers(existing: DataFrame | None, orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Merge the valid orders of some batches into the customer dimension.

    Existing customers keep their key; their ``first_order_date`` becomes the
    earlier of the stored and the new one. Customers seen for the first time
    are numbered after the largest existing key. Merging the same orders again
    changes nothing.
    """
    seen = (
        valid_orders(orders, as_of)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("__first_ts"), F.min(batch_date()).alias("__first_batch"))
        .withColumn("__first_date", F.to_date("__first_ts"))
    )
    if existing is None:
        existing = seen.sparkSession.createDataFrame([], DIM_CUSTOMER)
    known = existing.join(seen.select("customer_id", "__first_date"), "customer_id", "left").select(
        "customer_key", "customer_id", "customer_name", "city", "country", "customer_segment",
        F.least(F.col("first_order_date"), F.col("__first_date")).alias("first_order_date"),
        as_of_lit(as_of).alias("valid_from"), "valid_to", "is_current",
    )
    top = existing.agg(F.coalesce(F.max("customer_key"), F.lit(0)).cast("bigint").alias("__top"))
    fresh = seen.join(existing.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id",
        _batch_day("__first_batch").alias("__day"),
        F.concat(F.lit("Customer "), F.col("customer_id")).alias("customer_name"),
        pick("customer_id", CITIES).alias("city"),
        F.lit("GB").alias("country"),
        pick("customer_id", CUSTOMER_SEGMENTS).alias("customer_segment"),
        F.col("__first_date").alias("first_order_date"),
        as_of_lit(as_of).alias("valid_from"),
        ntz_lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    # One row: the largest existing key, joined on a constant so every new row can add it.
    fresh = fresh.withColumn("__one", F.lit(1)).join(F.broadcast(top.withColumn("__one", F.lit(1))), "__one")
    numbered = with_surrogate_key(fresh.drop("__one"), "customer_key", "customer_id", tie_breakers=[],
                                  buckets=MERGE_BUCKETS, leading="__day", offset="__top")
    return known.unionByName(numbered.select(*known.columns))


class RunLog:
    """The finished runs of a merge under ``state``, and the rows they saw per raw table and load date."""

    SCHEMA = "version int, as_of timestamp_ntz, source string, day date, n_rows long, checksum long"

    def __init__(self, spark: SparkSession, state: str, table: str):
        self.spark, self.state, self.table = spark, state.rstrip("/"), table
        self.path = f"{self.state}/{table}_runs"
        rows = spark.read.schema(self.SCHEMA).parquet(self.path).collect() if path_exists(spark, self.path) else []
        rows.sort(key=lambda r: r["version"])
        self.version, self.as_of = (rows[-1]["version"], rows[-1]["as_of"]) if rows else (0, None)
        self.seen = {(r["source"], r["day"]): (r["n_rows"], r["checksum"]) for r in rows}
        self.found: list[tuple] = []

    def changed_days(self, source: str, delivered: DataFrame) -> list[dt.date]:
        """Load dates whose rows differ from what earlier runs saw (the driver gets one row per date)."""
        code = F.xxhash64(*delivered.columns).bitwiseAND(F.lit(0xFFFFFFFF))
        # Added up as decimals: billions of rows with one load date would overflow a long.
        total = F.pmod(F.sum(code.cast("decimal(20,0)")), F.lit(1 << 62)).cast("long")
        marks = delivered.groupBy(batch_date().alias("day")).agg(F.count(F.lit(1)), total).collect()
        changed = [(source, *m) for m in marks if self.seen.get((source, m[0])) != (m[1], m[2])]
        self.found += changed
        return sorted(c[1] for c in changed)

    def version_path(self, version: int) -> str:
        return f"{self.state}/{self.table}/version={version:06d}"

    def record(self, as_of: dt.datetime | str) -> None:
        """Note the run as finished, with the dates it found changed."""
        rows = [(self.version + 1, as_datetime(as_of), *f) for f in [(None, None, None, None), *self.found]]
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def customer_dimension_merge(spark: SparkSession, orders: DataFrame, state: str,
                             as_of: dt.datetime | str) -> DataFrame:
    """Merge the orders that are new since the last run into the customer dimension kept under ``state``.

    Merging an order again changes nothing, so all orders of a changed load date are merged.
    """
    log = RunLog(spark, state, "dim_customer")
    days = log.changed_days("shop_orders", orders)
    pending = batch_date().isin(days)
    moved = log.version > 0 and log.as_of != as_datetime(as_of)
    if moved:
        pending = pending | (F.col("order_date") > ntz_lit(log.as_of))
    current = spark.read.parquet(log.version_path(log.version)) if log.version else None
    if days or moved or current is None:
        merged = merge_customers(current, orders.filter(pending), as_of)
        path = log.version_path(log.version + 1)
        merged.select(*DIM_CUSTOMER.fieldNames()).write.mode("overwrite").parquet(path)
        log.record(as_of)
        current = spark.read.parquet(path)
    return current.select(*DIM_CUSTOMER.fieldNames())


# ---------------------------------------------------------------- whole warehouse


def _top(df: DataFrame | None, key: str) -> DataFrame:
    """One row, ``__top``: the largest ``key`` so far (0 when none), joined on a constant ``__one``."""
    if df is None:
        raise ValueError("no table")
    return F.broadcast(df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("__top"))
                       .withColumn("__one", F.lit(1)))


def _number_new(fresh: DataFrame, existing: DataFrame | None, key: str, natural_key: str) -> DataFrame:
    """Key ``fresh`` rows after the largest key of ``existing``, ordered by bucket and id."""
    spark = fresh.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], f"{key} bigint")
    with_top = fresh.withColumn("__one", F.lit(1)).join(_top(existing, key), "__one").drop("__one")
    return with_surrogate_key(with_top, key, natural_key, offset="__top")


def merge_products(existing: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge sales lines into the product dimension, keeping ``__price_sum``/``__price_n`` for the mean.

    Greatest name and category and the price totals combine across batches, so
    the merged row equals the one built from all lines at once.
    """
    new = (lines.filter(F.col("quantity") > 0).groupBy("product_id").agg(
        F.max("product_name").alias("n_name"), F.max("category").alias("n_cat"),
        F.sum("unit_price").alias("n_sum"), F.count("unit_price").alias("n_cnt")))
    if existing is None:
        existing = new.sparkSession.createDataFrame(
            [], "product_key bigint, product_id string, product_name string, category string, "
                "__price_sum decimal(28,2), __price_n bigint")
    old = existing.select("product_key", F.col("product_id").alias("o_id"), "product_name", "category",
                          "__price_sum", "__price_n")
    both = old.join(new, old["o_id"].eqNullSafe(new["product_id"]), "full")
    merged = both.select(
        "product_key",
        F.coalesce(F.col("o_id"), F.col("product_id")).alias("product_id"),
        F.greatest("product_name", "n_name").alias("product_name"),
        F.greatest("category", "n_cat").alias("category"),
        (F.coalesce(F.col("__price_sum"), F.lit(0)) + F.coalesce(F.col("n_sum"), F.lit(0))).cast("decimal(28,2)")
        .alias("__price_sum"),
        (F.coalesce(F.col("__price_n"), F.lit(0)) + F.coalesce(F.col("n_cnt"), F.lit(0))).alias("__price_n"),
    )
    known = merged.filter(F.col("product_key").isNotNull())
    fresh = _number_new(merged.filter(F.col("product_key").isNull()).drop("product_key"), existing,
                        "product_key", "product_id")
    out = known.unionByName(fresh.select(*known.columns))
    price_sum = F.when(F.col("__price_n") > 0, F.col("__price_sum"))
    return out.select(
        "product_key", "product_id", "product_name", "category", subcategory(F.col("category")).alias("subcategory"),
        F.lit("BrandX").alias("brand"), mean_money(price_sum, "__price_n").alias("list_price"),
        F.lit(True).alias("is_active"), "__price_sum", "__price_n",
    )


def merge_suppliers(existing: DataFrame | None, purchases: DataFrame) -> DataFrame:
    new = (purchases.filter(F.col("supplier_id").isNotNull()).groupBy("supplier_id")
           .agg(F.max("supplier_name").alias("n_name")))
    if existing is None:
        existing = new.sparkSession.createDataFrame([], "supplier_key bigint, supplier_id string, supplier_name string")
    old = existing.select("supplier_key", "supplier_id", "supplier_name")
    merged = old.join(new, "supplier_id", "full").select(
        "supplier_key", "supplier_id", F.greatest("supplier_name", "n_name").alias("supplier_name"))
    known = merged.filter(F.col("supplier_key").isNotNull())
    fresh = _number_new(merged.filter(F.col("supplier_key").isNull()).drop("supplier_key"), existing,
                        "supplier_key", "supplier_id")
    out = known.unionByName(fresh.select(*known.columns))
    return out.select("supplier_key", "supplier_id", "supplier_name",
                      pick("supplier_id", SUPPLIER_COUNTRIES).alias("country"),
                      pick("supplier_id", PAYMENT_TERMS).alias("payment_terms"), F.lit(True).alias("is_active"))


def merge_stores(existing: DataFrame | None, orders: DataFrame, lines: DataFrame) -> DataFrame:
    ids = orders.select("store_id").unionByName(lines.select("store_id")).filter(F.col("store_id").isNotNull()).distinct()
    if existing is None:
        existing = ids.sparkSession.createDataFrame([], "store_key bigint, store_id string")
    fresh = _number_new(ids.join(existing.select("store_id"), "store_id", "left_anti"), existing, "store_key", "store_id")
    out = existing.select("store_key", "store_id").unionByName(fresh.select("store_key", "store_id"))
    return out.select(
        "store_key", "store_id", F.concat(F.lit("Store "), F.col("store_id")).alias("store_name"),
        pick("store_id", CITIES).alias("city"), pick("store_id", STORE_REGIONS).alias("region"),
        F.lit("GB").alias("country"), pick("store_id", STORE_TYPES).alias("store_type"))


RAW_IDS = {"shop_orders": "order_id", "order_lines": "sale_id", "purchase_orders": "purchase_id"}
INCREMENTAL_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_supplier", "dim_store",
                      "fact_orders", "fact_sales", "fact_purchases")


def _replace_batches(df: DataFrame, path: str, everything: bool, run: int) -> None:
    """Replace the batches that ``df`` holds, or the whole table.

    Rows of several batches are range partitioned on (batch, first column), which writes
    few files per batch while still splitting a large one over several tasks. The first
    run has one batch, so its rows are written from where they are.
    """
    dealt = df if run == 1 else df.repartitionByRange("batch", df.columns[0])
    (dealt.write.mode("overwrite").option("compression", "zstd")
     .option("partitionOverwriteMode", "static" if everything else "dynamic").partitionBy("batch").parquet(path))


def _accumulate(spark: SparkSession, state: str, table: str, delivered: DataFrame, days: list[dt.date],
                run: int) -> DataFrame:
    """Keep the rows of the changed ``days`` that no run has kept yet as batch ``run``; return all rows kept.

    Copies count: a row delivered twice is kept twice. Arrival keys (``row_key``)
    continue after the largest of the earlier batches, so a run repeated after a
    stop gives the same keys again.
    """
    path = f"{state}/raw/{table}"
    prior = spark.read.parquet(path).filter(F.col("batch") < run) if run > 1 else None
    new = delivered.filter(batch_date().isin(days))
    if prior is not None:
        new = new.exceptAll(prior.filter(batch_date().isin(days)).select(*delivered.columns))
    _number_new(new, prior, "row_key", RAW_IDS[table]).write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/batch={run}")
    return spark.read.parquet(path).filter(F.col("batch") <= run)


def _dim_version(spark: SparkSession, log: RunLog, version: int) -> dict[str, DataFrame] | None:
    """Dimensions (with the product price totals) and marts of a recorded version, or None before the first."""
    if not version:
        return None
    names = ("dim_date", "dim_customer", "dim_product", "dim_supplier", "dim_store", "dim_product_totals")
    return {t: spark.read.parquet(f"{log.state}/{t}/version={version:06d}") for t in names + tuple(MART_TABLES)}


def _changed(new: DataFrame, old: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keys of ``new`` rows that are absent from ``old`` or differ from it in any of ``cols`` (NULLs equal)."""
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    return (
        new.alias("n").join(old.alias("o"), F.col(f"n.{key}") == F.col(f"o.{key}"), "left")
        .filter(F.col(f"o.{key}").isNull() | ~same)
        .select(F.col(f"n.{key}").alias(key))
    )


def _replace_groups(old: DataFrame, fresh: DataFrame, affected: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` without the rows of the ``affected`` groups, plus ``fresh`` (the recomputed rows of those groups)."""
    return old.join(affected, keys, "left_anti").select(*old.columns).unionByName(fresh.select(*old.columns))


def update_marts(star: dict[str, DataFrame], prev: dict[str, DataFrame], new_sales: DataFrame,
                 new_orders: DataFrame, new_purchases: DataFrame, marts_before: dict[str, DataFrame],
                 as_of: dt.datetime | str) -> dict[str, DataFrame]:
    """Recompute only the mart rows whose groups the new facts or changed dimension rows touch.

    A group (a day, a month, a customer, a product, a store, a supplier) is
    rebuilt from all of its facts and replaces its earlier row; every other row
    is carried over unchanged.
    """
    from tillroll.operators import marts as m

    fs, fo, fp = star["fact_sales"], star["fact_orders"], star["fact_purchases"]
    cal = F.broadcast(star["dim_date"].select("date_key", "full_date", "year", "month"))
    changed_products = _changed(star["dim_product"], prev["dim_product"], "product_key",
                                ["product_name", "category"])
    changed_suppliers = _changed(star["dim_supplier"], prev["dim_supplier"], "supplier_key", ["supplier_name"])

    days = new_sales.join(cal, F.col("sale_date_key") == F.col("date_key")).select("full_date").distinct()
    day_keys = days.join(cal, "full_date").select(F.col("date_key").alias("sale_date_key"))
    daily = m.daily_sales_summary(fs.join(day_keys, "sale_date_key", "left_semi"), fo, star["dim_date"], as_of)

    touched_sales = new_sales.select("sale_date_key").unionByName(
        fs.join(changed_products, "product_key", "left_semi").select("sale_date_key"))
    months = touched_sales.join(cal, F.col("sale_date_key") == F.col("date_key")).select("year", "month").distinct()
    month_keys = months.join(cal, ["year", "month"]).select(F.col("date_key").alias("sale_date_key"))
    monthly = m.monthly_revenue(fs.join(month_keys, "sale_date_key", "left_semi"), star["dim_date"],
                                star["dim_product"], as_of)

    customers = new_orders.select("customer_key").distinct()
    clv = m.customer_lifetime_value(fo.join(customers, "customer_key", "left_semi"), star["dim_customer"],
                                    star["dim_date"], as_of)

    products = new_sales.select("product_key").unionByName(changed_products).distinct()
    top = m.product_sales_totals(fs.join(products, "product_key", "left_semi"), star["dim_product"], as_of)

    stores = new_orders.select("store_key").unionByName(
        fo.join(new_sales.select("order_key").distinct(), "order_key", "left_semi").select("store_key")).distinct()
    store_orders = fo.join(stores, "store_key", "left_semi")
    store = m.store_performance(store_orders, star["dim_store"],
                                fs.join(store_orders.select("order_key"), "order_key", "left_semi"), as_of)

    suppliers = new_purchases.select("supplier_key").unionByName(changed_suppliers).distinct()
    supplier = m.supplier_performance(fp.join(suppliers, "supplier_key", "left_semi"), star["dim_supplier"], as_of)

    margin_products = products.unionByName(new_purchases.select("product_key")).distinct()
    margin = m.sales_vs_purchases(fs.join(margin_products, "product_key", "left_semi"),
                                  fp.join(margin_products, "product_key", "left_semi"),
                                  star["dim_date"], star["dim_product"], as_of)

    return {
        "mv_daily_sales_summary": _replace_groups(marts_before["mv_daily_sales_summary"], daily, days, ["full_date"]),
        "mv_monthly_revenue": _replace_groups(marts_before["mv_monthly_revenue"], monthly, months, ["year", "month"]),
        "mv_customer_lifetime_value": _replace_groups(marts_before["mv_customer_lifetime_value"], clv, customers,
                                                      ["customer_key"]),
        "mv_top_products": _replace_groups(marts_before["mv_top_products"], top, products, ["product_key"]),
        "mv_store_performance": _replace_groups(marts_before["mv_store_performance"], store, stores, ["store_key"]),
        "mv_supplier_performance": _replace_groups(marts_before["mv_supplier_performance"], supplier, suppliers,
                                                   ["supplier_key"]),
        "mv_sales_vs_purchases": _replace_groups(marts_before["mv_sales_vs_purchases"], margin, margin_products,
                                                 ["product_key"]),
    }


def read_fact(spark: SparkSession, state: str, name: str) -> DataFrame:
    """A fact kept under ``state``, with the ``batch`` (run) that each row belongs to."""
    schema = StructType([*STAR_TABLES[name].fields, StructField("batch", IntegerType())])
    return spark.read.schema(schema).parquet(f"{state}/{name}")


def latest_tables(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """The star schema and marts as of the last recorded run under ``state``."""
    version = RunLog(spark, state, "warehouse").version
    if not version:
        raise ValueError(f"no run finished under {state}")
    return {t: read_fact(spark, state, t).drop("batch") if t.startswith("fact_")
            else spark.read.parquet(f"{state}/{t}/version={version:06d}") for t in INCREMENTAL_TABLES + tuple(MART_TABLES)}


FACT_COLUMNS = {
    "fact_orders": ["order_key", "order_id", "customer_key", "customer_id", "store_key", "store_id", "order_date_key",
                    "order_status", "payment_method", "channel", "total_amount", "item_count", "loaded_at"],
    "fact_sales": ["sale_key", "sale_id", "order_key", "order_id", "product_key", "product_id", "store_key",
                   "store_id", "sale_date_key", "quantity", "unit_price", "discount_pct", "net_amount", "loaded_at"],
    "fact_purchases": ["purchase_key", "purchase_id", "supplier_key", "supplier_id", "product_key", "product_id",
                       "store_key", "store_id", "purchase_date_key", "quantity", "unit_cost", "total_cost",
                       "purchase_status", "delivery_days", "loaded_at"],
}


def incremental_warehouse_refresh(spark: SparkSession, raw: dict[str, DataFrame], state: str,
                                  as_of: dt.datetime | str) -> DataFrame:
    """Apply the raw rows that are new since the last run to the star schema and marts kept under ``state``.

    Dimensions merge the new rows into the previous version (existing keys
    stay). Facts are kept per run: an order or purchase fact row lives in its raw
    row's batch and is keyed by that row's arrival key; a sales pair lives in the
    batch that formed it (the later of its line's and its order's). A run rewrites
    only the batches it touches: its own, those of orders that received new lines
    (their line counts change), and those of held purchases whose product or store
    has just entered the dimensions. Marts are updated for the groups the new facts
    touch. The first run, and any run with another ``as_of`` than the one before,
    builds facts and marts from all rows kept, as every stamp changes. Returns the
    row counts of the fifteen tables.
    """
    log = RunLog(spark, state, "warehouse")
    days = {t: log.changed_days(t, raw[t]) for t in RAW_IDS}
    version, run = log.version, log.version + 1
    everything = log.as_of != as_datetime(as_of)
    if everything or any(days.values()):
        acc = {t: _accumulate(spark, state, t, raw[t], days[t], run) for t in RAW_IDS}
        new = {t: acc[t].filter(F.col("batch") == run) for t in RAW_IDS}
        prev = _dim_version(spark, log, version)

        def put(t: str, df: DataFrame) -> DataFrame:
            path = f"{state}/{t}/version={run:06d}"
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
            return spark.read.parquet(path)

        d_date = put("dim_date", dims.dim_date(spark, as_of))
        d_cust = put("dim_customer", merge_customers(prev["dim_customer"] if prev else None,
                                                     acc["shop_orders"] if everything else new["shop_orders"], as_of))
        totals = put("dim_product_totals", merge_products(prev["dim_product_totals"] if prev else None,
                                                          new["order_lines"]))
        d_prod = put("dim_product", totals.drop("__price_sum", "__price_n"))
        d_supp = put("dim_supplier", merge_suppliers(prev["dim_supplier"] if prev else None, new["purchase_orders"]))
        d_store = put("dim_store", merge_stores(prev["dim_store"] if prev else None, new["shop_orders"],
                                                new["order_lines"]))
        new_products = (d_prod.join(prev["dim_product"].select("product_key"), "product_key", "left_anti")
                        if prev else d_prod).select("product_key", "product_id")
        new_stores = (d_store.join(prev["dim_store"].select("store_key"), "store_key", "left_anti")
                      if prev else d_store).select("store_key", "store_id")

        orders_all, lines_all, purchases_all = acc["shop_orders"], acc["order_lines"], acc["purchase_orders"]

        def touched(rows: DataFrame, hits: DataFrame) -> DataFrame:
            """The rows of this run's batch and of the batches in ``hits``; all rows if everything is built."""
            if everything:
                return rows
            return rows.filter(F.col("batch").isin([run, *[r[0] for r in hits.select("batch").distinct().collect()]]))

        # Order facts: this run's batch and the batches of orders that received new lines.
        line_ids = new["order_lines"].select("order_id").where(F.col("order_id").isNotNull()).distinct()
        orders_t = touched(orders_all, orders_all.join(line_ids, "order_id", "left_semi"))
        counts = (lines_all.join(orders_t.select("order_id").distinct(), "order_id", "left_semi")
                  .groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("item_count")))
        fo_rows = (valid_orders(orders_t, as_of).filter(F.col("store_id").isNotNull())
                   .join(counts, "order_id", "left")
                   .join(d_cust.select("customer_id", "customer_key"), "customer_id")
                   .join(d_store.select("store_id", "store_key"), "store_id")
                   .withColumn("order_key", F.col("row_key"))
                   .withColumn("order_date_key", date_key("order_date"))
                   .withColumn("item_count", F.coalesce(F.col("item_count"), F.lit(0)).cast("int"))
                   .withColumn("loaded_at", as_of_lit(as_of)))
        _replace_batches(fo_rows.select(*FACT_COLUMNS["fact_orders"], "batch"), f"{state}/fact_orders", everything, run)
        fo_b = read_fact(spark, state, "fact_orders")

        # Sales facts: pairs formed by new lines, or by new orders with lines that arrived earlier.
        def pairs(lines: DataFrame, orders: DataFrame) -> DataFrame:
            return (valid_sales(lines).drop("row_key")
                    .join(orders.select("order_id", "order_key", F.col("batch").alias("__obatch")), "order_id")
                    .join(d_prod.select("product_id", "product_key"), "product_id")
                    .join(d_store.select("store_id", "store_key"), "store_id"))

        fresh = pairs(lines_all, fo_b) if everything else pairs(new["order_lines"], fo_b).unionByName(
            pairs(lines_all.filter(F.col("batch") < run), fo_b.filter(F.col("batch") == run)))
        fresh = (fresh.withColumn("batch", F.greatest(F.col("batch"), F.col("__obatch")))
                 .withColumn("sale_date_key", date_key("sale_date")).withColumn("loaded_at", as_of_lit(as_of))
                 .select(*[c for c in FACT_COLUMNS["fact_sales"] if c != "sale_key"], "batch"))
        old_sales = None if everything else read_fact(spark, state, "fact_sales").filter(F.col("batch") < run)
        _replace_batches(_number_new(fresh, old_sales, "sale_key", "sale_id").select(*FACT_COLUMNS["fact_sales"], "batch"),
                         f"{state}/fact_sales", everything, run)

        # Purchase facts: this run's batch and the batches holding purchases of newly known products or stores.
        held = purchases_all.join(new_products.select("product_id"), "product_id", "left_semi").unionByName(
            purchases_all.join(new_stores.select("store_id"), "store_id", "left_semi"))
        fp_rows = (valid_purchases(touched(purchases_all, held))
                   .join(d_supp.select("supplier_id", "supplier_key"), "supplier_id")
                   .join(d_prod.select("product_id", "product_key"), "product_id")
                   .join(d_store.select("store_id", "store_key"), "store_id")
                   .withColumn("purchase_key", F.col("row_key"))
                   .withColumn("purchase_date_key", date_key("purchase_date"))
                   .withColumn("delivery_days",
                               F.datediff(F.to_date("actual_delivery"), F.to_date("purchase_date")).cast("int"))
                   .withColumn("loaded_at", as_of_lit(as_of)))
        _replace_batches(fp_rows.select(*FACT_COLUMNS["fact_purchases"], "batch"), f"{state}/fact_purchases", everything, run)

        fs_b = read_fact(spark, state, "fact_sales")
        fp_b = read_fact(spark, state, "fact_purchases")
        star = {"dim_date": d_date, "dim_customer": d_cust, "dim_product": d_prod, "dim_supplier": d_supp,
                "dim_store": d_store, "fact_orders": fo_b.drop("batch"), "fact_sales": fs_b.drop("batch"),
                "fact_purchases": fp_b.drop("batch")}
        if everything:
            marts_now = build_marts(star, as_of)
        else:
            pend = F.col("batch") == run
            new_purchases = (fp_b.filter(pend).drop("batch").unionByName(
                                 fp_b.drop("batch").join(new_products.select("product_key"), "product_key", "left_semi"))
                             .unionByName(fp_b.drop("batch").join(new_stores.select("store_key"), "store_key",
                                                                  "left_semi")))
            marts_now = update_marts(star, prev, fs_b.filter(pend).drop("batch"), fo_b.filter(pend).drop("batch"),
                                     new_purchases, {t: prev[t] for t in MART_TABLES}, as_of)
        for name, df in marts_now.items():
            put(name, df)
        log.record(as_of)
    return row_counts(latest_tables(spark, state))
