"""Streaming ingest of sales-line files into the raw sales table.

Both jobs use the file sink, whose commit log in the checkpoint makes every
micro-batch land exactly once: after a stop, a restart with the same checkpoint
resumes from the last committed batch, neither losing nor repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import ORDER_LINES
from tillroll.streaming.sources import read_stream


def _sink(df: DataFrame, path: str, checkpoint: str, available_now: bool):
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def order_lines_stream_ingest(spark: SparkSession, source_root: str, table: str, quarantine: str,
                              checkpoint: str, available_now: bool = True) -> list:
    """Append arriving sales lines to ``table``; lines without a sale_id go to ``quarantine``.

    Returns the two started queries; with ``available_now`` they stop once
    every file present at start has been processed.
    """
    lines = read_stream(spark, source_root, "order_lines", ORDER_LINES)
    good = _sink(lines.filter(F.col("sale_id").isNotNull()), table, checkpoint + "/table", available_now)
    bad = _sink(lines.filter(F.col("sale_id").isNull()), quarantine, checkpoint + "/quarantine", available_now)
    return [good, bad]


def order_lines_stream_dedup(spark: SparkSession, source_root: str, table: str, checkpoint: str,
                             available_now: bool = True):
    """Append each distinct sales line once, however far apart its copies arrive.

    Deduplication compares all thirteen columns, NULLs equal. Its state holds
    every distinct row seen, kept in the checkpoint; on a large cluster use the
    RocksDB state store so it lives on disk rather than on the heap.
    """
    lines = read_stream(spark, source_root, "order_lines", ORDER_LINES)
    return _sink(lines.dropDuplicates(lines.columns), table, checkpoint, available_now)
