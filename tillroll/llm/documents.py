"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import new_run_dir, read_table, stored_in_buckets


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) under ``root``."""
    return read_table(spark, root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared folder and read it back.

    This ends the lineage: a lost executor costs its running tasks only, and no
    step above is computed twice.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Like ``stored``, but split into buckets by ``key``: later joins on the key leave these rows where they are.

    Only rows whose key is among ``keys`` are kept, or with ``how`` "left_anti" only the others.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored_in_buckets(df.repartition(parts, key).join(keys, key, how), key, name, parts)
