"""Building the star schema and the marts, in memory or as written layers.

``build_star`` builds each table when it is first asked for, so a caller pays only for
the tables that it uses. ``star_schema_build`` and
``marts_refresh`` write each layer with overwrite semantics and read it back, so
facts are built from the stored dimensions and marts from the stored star,
never by recomputing the earlier lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dimensions as dims
from tillroll.operators import facts
from tillroll.operators import marts
from tillroll.sources.schemas import MART_TABLES, STAR_TABLES
from tillroll.sources.tables import read_table, stored_in_buckets, write_tables

# Columns of the sales fact that the marts use.
SALES_IN_MARTS = ["order_key", "product_key", "sale_date_key", "quantity", "unit_price", "net_amount"]


class Tables(Mapping):
    """Tables by name, each built when it is first asked for and kept from then on."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders, self._built = dict(builders), {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def together(self, *names: str) -> list[DataFrame]:
        """Tables that don't depend on each other, built at the same time."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            return list(pool.map(self.__getitem__, names))

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def _dimensions(spark: SparkSession, raw: Mapping[str, DataFrame], as_of: dt.datetime | str,
                days: int) -> dict[str, Callable[[], DataFrame]]:
    orders, lines, purchases = raw["shop_orders"], raw["order_lines"], raw["purchase_orders"]
    return {
        "dim_date": lambda: dims.dim_date(spark, as_of, days),
        "dim_customer": lambda: dims.dim_customer(orders, as_of),
        "dim_product": lambda: dims.dim_product(lines),
        "dim_supplier": lambda: dims.dim_supplier(purchases),
        "dim_store": lambda: dims.dim_store(orders, lines),
    }


def build_star(spark: SparkSession, raw: Mapping[str, DataFrame], as_of: dt.datetime | str,
               days: int = dims.CALENDAR_DAYS) -> Tables:
    """All eight star-schema tables from the raw tables."""
    orders, lines, purchases = raw["shop_orders"], raw["order_lines"], raw["purchase_orders"]
    def fact_sales() -> DataFrame:
        fact_orders, dim_product = star.together("fact_orders", "dim_product")
        return facts.fact_sales(lines, fact_orders, dim_product, star["dim_store"], as_of)

    star = Tables({
        **_dimensions(spark, raw, as_of, days),
        "fact_orders": lambda: facts.fact_orders(orders, lines, *star.together("dim_customer", "dim_store"), as_of),
        "fact_sales": fact_sales,
        "fact_purchases": lambda: facts.fact_purchases(purchases, *star.together("dim_supplier", "dim_product", "dim_store"), as_of),
    })
    return star


def build_marts(star: Mapping[str, DataFrame], as_of: dt.datetime | str, products: int | None = None) -> dict[str, DataFrame]:
    """The seven marts from the star schema; no mart reads another. ``products`` is the product dimension's size, if known."""
    fs, fo, fp = star["fact_sales"], star["fact_orders"], star["fact_purchases"]
    return {
        "mv_daily_sales_summary": marts.daily_sales_summary(fs, fo, star["dim_date"], as_of),
        "mv_monthly_revenue": marts.monthly_revenue(fs, star["dim_date"], star["dim_product"], as_of, products),
        "mv_customer_lifetime_value": marts.customer_lifetime_value(fo, star["dim_customer"], star["dim_date"], as_of),
        "mv_top_products": marts.product_sales_totals(fs, star["dim_product"], as_of),
        "mv_store_performance": marts.store_performance(fo, star["dim_store"], fs, as_of),
        "mv_supplier_performance": marts.supplier_performance(fp, star["dim_supplier"], as_of),
        "mv_sales_vs_purchases": marts.sales_vs_purchases(fs, fp, star["dim_date"], star["dim_product"], as_of),
    }


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table: one global count per table, unioned."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_schema_build(spark: SparkSession, raw: Mapping[str, DataFrame], target: str,
                      as_of: dt.datetime | str, days: int = dims.CALENDAR_DAYS) -> DataFrame:
    """Write five dimensions, then three facts built from the stored dimensions; report row counts.

    The raw tables are only read. A rerun overwrites all eight tables with the
    same rows, since keys and attributes are deterministic.
    """
    stored_dims = write_tables(spark, Tables(_dimensions(spark, raw, as_of, days)), target, STAR_TABLES)
    # Exact sizes of the stored dimensions decide which lookups may broadcast.
    dim_counts = row_counts(stored_dims)
    sizes = {r["table_name"]: int(r["row_count"]) for r in dim_counts.collect()}
    orders, lines, purchases = raw["shop_orders"], raw["order_lines"], raw["purchase_orders"]
    first = write_tables(spark, Tables({
        "fact_orders": lambda: facts.fact_orders(orders, lines, stored_dims["dim_customer"], stored_dims["dim_store"], as_of, sizes),
        "fact_purchases": lambda: facts.fact_purchases(purchases, stored_dims["dim_supplier"], stored_dims["dim_product"],
                                                       stored_dims["dim_store"], as_of, sizes),
    }), target, STAR_TABLES)
    sales = write_tables(spark, {
        "fact_sales": facts.fact_sales(lines, first["fact_orders"], stored_dims["dim_product"],
                                       stored_dims["dim_store"], as_of, sizes),
    }, target, STAR_TABLES)
    fact_counts = row_counts({**first, **sales})
    counted = {r["table_name"]: int(r["row_count"]) for r in fact_counts.collect()}
    counted.update(sizes)
    return spark.createDataFrame([(name, counted[name]) for name in STAR_TABLES], "table_name string, row_count bigint")


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in STAR_TABLES}


def marts_refresh(spark: SparkSession, star_root: str, target: str, as_of: dt.datetime | str) -> DataFrame:
    """Rebuild and write the seven marts from a stored star schema; report row counts.

    Four marts group the sales by order, so the columns in use are dealt by order once for all of them.
    """
    star = read_star(spark, star_root)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    star["fact_sales"] = stored_in_buckets(star["fact_sales"].select(*SALES_IN_MARTS).repartition(parts, "order_key"), "order_key", "sales", parts)
    stored = write_tables(spark, build_marts(star, as_of, star["dim_product"].count()), target, MART_TABLES)
    return row_counts({name: stored[name] for name in MART_TABLES})


def read_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in MART_TABLES}

