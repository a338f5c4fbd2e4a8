"""Streaming reads of raw tables whose files keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.tables import path_exists, table_path

# Files taken per micro-batch, so a backlog is worked off in bounded steps.
MAX_FILES_PER_TRIGGER = 64


def read_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with a declared schema.

    A table is a folder of files; a table stored as the single file
    ``name.parquet`` is streamed through a glob anchored at ``root``.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    folder = table_path(root, name)
    if not path_exists(spark, folder) and path_exists(spark, folder + ".parquet"):
        return reader.option("basePath", root).parquet(folder + ".parquet*")
    return reader.parquet(folder)
