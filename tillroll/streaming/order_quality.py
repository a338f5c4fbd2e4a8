"""Running failure counts of the order quality rules over a stream of raw orders.

Row-wise rules are additive, so one global streaming aggregation keeps the
total and every rule's failure count. A uniqueness rule needs the number of
distinct non-NULL values seen so far: a streaming deduplication on the column
followed by a count. Both run in complete mode and replace a one-row table per
micro-batch, so a replayed batch rewrites the same numbers; the checkpoint
holds the running state across stops and restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import ROW_WISE_KINDS, Rule, failing, load_rules
from tillroll.sources.schemas import SHOP_ORDERS
from tillroll.streaming.sources import read_stream

TABLE = "shop_orders"


def _replace_with(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool):
    writer = (df.writeStream.outputMode("complete").foreachBatch(_replace_with(path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_rules(rules: DataFrame) -> list[Rule]:
    picked = [r for r in load_rules(rules) if r.table_name == TABLE]
    for r in picked:
        if r.rule_kind not in ROW_WISE_KINDS + ("unique",):
            raise ValueError(f"rule {r.rule_id}: {r.rule_kind} cannot be counted on a stream of {TABLE}")
    return picked


def order_quality_stream(spark: SparkSession, source_root: str, rules: DataFrame, state: str,
                         as_of: dt.datetime | str, available_now: bool = True) -> list:
    """Start the streaming counters; returns the started queries."""
    picked = order_rules(rules)
    orders = read_stream(spark, source_root, TABLE, SHOP_ORDERS)
    counts = orders.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(failing(r, as_of)).alias(f"f{r.rule_id}") for r in picked if r.rule_kind in ROW_WISE_KINDS],
    )
    started = [_start(counts, state + "/counts", state + "/checkpoint/counts", available_now)]
    for r in picked:
        if r.rule_kind == "unique":
            distinct = (orders.filter(F.col(r.column_name).isNotNull()).dropDuplicates([r.column_name])
                        .agg(F.count(F.lit(1)).alias("distinct")))
            started.append(_start(distinct, f"{state}/distinct_{r.rule_id}",
                                  f"{state}/checkpoint/distinct_{r.rule_id}", available_now))
    return started


def order_quality_counts(spark: SparkSession, rules: DataFrame, state: str) -> DataFrame:
    """``(rule_id, check_name, total_records, failed_records)`` from the counters' latest tables."""
    picked = order_rules(rules)
    counts = spark.read.parquet(state + "/counts")
    rows = []
    for r in picked:
        if r.rule_kind == "unique":
            d = spark.read.parquet(f"{state}/distinct_{r.rule_id}").select(F.col("distinct").alias(f"d{r.rule_id}"))
            counts = counts.unionByName(d, allowMissingColumns=True)
    # One row per counter table; collapse them into one row.
    merged = counts.agg(*[F.max(c).alias(c) for c in counts.columns])
    for r in picked:
        failed = (F.col("total") - F.coalesce(F.col(f"d{r.rule_id}"), F.lit(0))) if r.rule_kind == "unique" \
            else F.col(f"f{r.rule_id}")
        rows.append(F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.check_name).alias("check_name"),
                             F.col("total").cast("bigint").alias("total_records"),
                             failed.cast("bigint").alias("failed_records")))
    return merged.select(F.inline(F.array(*rows)))
