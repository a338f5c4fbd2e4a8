"""Reading and writing warehouse tables (Parquet folders).

A table is a Parquet folder. Raw tables are read with their declared schemas;
layer tables are written with ``mode("overwrite")`` so a rerun replaces the
earlier output instead of appending to it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.schemas import DQ_RULES, RAW_TABLES


def table_path(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` qualified by its file system, and that file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.makeQualified(jpath), fs


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    jpath, fs = _hadoop_path(spark, path)
    return fs.exists(jpath)


def parquet_source(spark: SparkSession, root: str, name: str) -> str:
    """The table ``name`` under ``root``: a folder ``name``, else ``name.parquet``."""
    base = table_path(root, name)
    if not path_exists(spark, base) and path_exists(spark, base + ".parquet"):
        return base + ".parquet"
    return base


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Full scan of one table under ``root``; with a schema, columns are read as declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(parquet_source(spark, root, name))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three raw tables and the quality rules, each read with its declared schema."""
    tables = {name: read_table(spark, root, name, schema) for name, (schema, _) in RAW_TABLES.items()}
    tables["dq_rules"] = read_table(spark, root, "dq_rules", DQ_RULES)
    return tables


def conform(df: DataFrame, schema: StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Coerce ``df`` to the declared columns and types, failing on NULL in ``required``.

    The NULL test is evaluated inside the write's own tasks (``raise_error``), so
    it costs no extra pass over the data.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL {f.name} is not allowed"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _paths_read(df: DataFrame) -> list[str]:
    """The qualified root folders of the file tables that ``df`` scans (a few per table, not every file)."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and "HadoopFs" in leaf.relation().getClass().getName():
            roots = leaf.relation().location().rootPaths()
            out += [_hadoop_path(df.sparkSession, roots.apply(k).toString())[0].toString() for k in range(roots.size())]
    return out


def replace_table(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Drop and recreate the table at ``path`` with the rows of ``df``.

    Refuses to overwrite a table that ``df`` itself reads, which would destroy
    its own input half way through the job.
    """
    target = _hadoop_path(df.sparkSession, path)[0].toString().rstrip("/")
    for src in _paths_read(df):
        if src.rstrip("/") == target or src.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the job reads it")
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                 schemas: Mapping[str, StructType] | None = None, parallel: int = 8) -> dict[str, DataFrame]:
    """Write each table under ``root`` and return them read back from storage.

    The tables must not depend on each other. Their jobs are submitted from up
    to ``parallel`` driver threads at once, so small tables fill the cores a
    large one leaves idle. Reading back cuts the lineage, so later layers start
    from the stored files instead of recomputing the earlier plans.
    """
    def write(name: str) -> None:
        schema = schemas.get(name) if schemas else None
        replace_table(tables[name], table_path(root, name), schema)

    names = list(tables)
    if parallel > 1 and len(names) > 1:
        with ThreadPoolExecutor(max_workers=min(parallel, len(names))) as pool:
            for f in [pool.submit(write, n) for n in names]:
                f.result()
    else:
        for n in names:
            write(n)
    return {n: spark.read.parquet(table_path(root, n)) for n in names}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and streaming state there, never in a
    machine-local temporary folder. Only a session that runs on one machine
    (master ``local``) may leave it unset; it then gets a scratch folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back, so that later steps start from the files."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, key: str, name: str, parts: int) -> DataFrame:
    """Like ``stored``, for rows already dealt by ``key`` over ``parts`` partitions: later joins and groups on the key needn't shuffle them."""
    spark, table = df.sparkSession, "kept_" + uuid.uuid4().hex
    (df.write.bucketBy(parts, key).option("path", new_run_dir(spark, name)).option("compression", "zstd")
     .saveAsTable(table, format="parquet"))
    kept = spark.table(table)
    # The name is only needed to read the buckets; the files stay.
    spark.sql(f"DROP TABLE {table}")
    return kept
