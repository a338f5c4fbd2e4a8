"""The quality log of every audit run, kept so that runs can be compared.

The log is a Parquet folder with one partition per run. Writing a run replaces the
partition of its run_id and touches no other, so a repeated or restarted run leaves
one copy of its rows, and earlier runs stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import as_datetime, as_of_lit
from tillroll.operators.quality import quality_audit
from tillroll.sources.schemas import QUALITY_LOG
from tillroll.sources.tables import conform


def record_run(log: DataFrame, path: str) -> None:
    """Store the log rows of one or more runs, replacing those with the same run_id only."""
    (conform(log, QUALITY_LOG).repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUALITY_LOG).parquet(path).select(*QUALITY_LOG.names)


def loaded_by(table: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The rows that a table held at ``as_of``; rows without a load time have always been there."""
    return table.filter(F.col("ingested_at").isNull() | (F.col("ingested_at") <= as_of_lit(as_of)))


def audit_runs(raw: Mapping[str, DataFrame], rules: DataFrame, runs: Iterable[tuple[str, dt.datetime | str]], path: str) -> None:
    """Audit the raw tables as they stood at each run's load time, one run (run_id, as_of) after the other."""
    for run_id, as_of in runs:
        tables = {name: loaded_by(df, as_of) for name, df in raw.items()}
        record_run(quality_audit(tables, rules, run_id, as_of), path)


def month_starts(last: dt.datetime | str, months: int) -> list[dt.datetime]:
    """Midnight on the first day of each of the ``months`` months up to that of ``last``, earliest first."""
    last = as_datetime(last)
    count = [last.year * 12 + last.month - 1 - back for back in range(months)]
    return [dt.datetime(c // 12, c % 12 + 1, 1) for c in reversed(count)]
