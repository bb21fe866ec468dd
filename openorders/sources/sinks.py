"""Table sinks for report outputs, and where a job writes them.

Outputs go under the shared folder the session names: ``spark.openorders.output.dir``
if set, else ``<spark.checkpoint.dir>/openorders``. Every job run writes into a
fresh run folder of its own, so a run never deletes or rewrites what another run
wrote. Tables that are replaced by scope (the summary table) are written as
append-only snapshots with a run id, and readers take each scope's latest run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "spark.openorders.output.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder for report outputs, from the session settings."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a shared folder")
    return ckpt.rstrip("/") + "/openorders"


def new_run_id() -> str:
    """Sortable, unique id of one job run."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/runs/{run_id or new_run_id()}"


def _spread(df: DataFrame, partition_by: list[str], sort_by: list[str] | None) -> DataFrame:
    """Bring each partition value's rows together, sorted by the partition columns, then the order columns.

    A task writes one file per value it holds, so with every value in every task the files would
    grow with the product of both. Rebalancing splits a value that holds a large share of the rows.
    """
    keys = [*partition_by, *[c for c in (sort_by or []) if c not in partition_by]]
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Write a new Parquet table; fails rather than replacing an existing one."""
    if partition_by:
        df = _spread(df, partition_by, sort_by)
    elif sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None,
          sort_by: list[str] | None = None) -> DataFrame:
    """Write an intermediate result that is read more than once, and continue from the table.

    This cuts the lineage: later steps read the table instead of re-planning and
    recomputing everything behind it, and a lost executor cannot take the result
    with it.
    """
    write_table(df, path, partition_by, sort_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_snapshot(df: DataFrame, path: str, run_id: str, partition_by: list[str],
                    covered: DataFrame | None = None) -> str:
    """Append ``df`` as run ``run_id`` of a table partitioned by ``partition_by``.

    ``covered`` lists the keys that the run stands for, those without rows included; by
    default the keys of ``df``. It is written last, so a broken run replaces nothing.
    """
    keys = (df if covered is None else covered).select(*partition_by).distinct()
    (_spread(df.withColumn("run_id", F.lit(run_id)), partition_by, None)
     .write.mode("append").partitionBy(*partition_by, "run_id").parquet(f"{path}/rows"))
    keys.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{path}/covered")
    return path


def read_latest_snapshot(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """Rows of each key's latest run; ``schema`` names the table's columns with their types."""
    df = spark.read.schema(f"{schema}, run_id string").parquet(f"{path}/rows")
    latest = spark.read.parquet(f"{path}/covered").groupBy(*key).agg(F.max("run_id").alias("run_id"))
    return df.join(latest, [*key, "run_id"], "left_semi").drop("run_id")


def write_csv_text(df: DataFrame, path: str) -> str:
    """CSV with a header, values written exactly (no trimming, quotes doubled)."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path
