"""Loading raw files into the raw tables under their declared schemas.

A load reads the source files with the declared column types (no inference),
keeps every row and value as delivered (repeats, case, spaces), and refuses a
row without its identifier. The identifier test runs before anything is
written, so a rejected load leaves any earlier table untouched; the same test
also guards the write itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import RAW_TABLES
from tillroll.sources.tables import conform, replace_table


class LoadRejected(ValueError):
    """Raised when a raw file carries a row without its identifier."""


def read_declared(spark: SparkSession, source: str, table: str) -> DataFrame:
    """The rows of ``source`` typed as the declared schema of raw ``table``."""
    schema, _ = RAW_TABLES[table]
    df = spark.read.schema(schema).parquet(source)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def load_raw_table(spark: SparkSession, source: str, table: str, target: str) -> DataFrame:
    """Replace the raw table at ``target`` with the rows of ``source``; return it read back.

    Raises ``LoadRejected`` if any row lacks the table's identifier.
    """
    schema, key = RAW_TABLES[table]
    df = read_declared(spark, source, table)
    if df.filter(F.col(key).isNull()).limit(1).count() > 0:
        raise LoadRejected(f"{table}: a row without {key} was delivered; nothing was written")
    replace_table(conform(df, schema, required=(key,)), target)
    return spark.read.parquet(target)
