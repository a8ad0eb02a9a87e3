"""Writers: the quality report, stage outputs, the star schema and the audit table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roomlens.sources.schemas import AUDIT

AUDIT_TABLE = "pipeline_metadata"
STAR_STAGE = "load_star_schema"


def write_csv_report(df: DataFrame, uri: str) -> None:
    """Replace a small report with one headed CSV file.

    The report has one row per profiled column, so a single output task is
    cheap. Outer white space is written as is.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(uri)
    )


def write_parquet(df: DataFrame, uri: str) -> None:
    """Replace a stage output with Parquet."""
    df.write.mode("overwrite").parquet(uri)


def table_uri(catalog_root: str, name: str) -> str:
    return f"{catalog_root.rstrip('/')}/{name}"


def write_parquet_observed(df: DataFrame, uri: str, metrics: list | None = None, name: str = "written") -> dict:
    """Replace a stage output with Parquet and return metrics gathered while
    writing (by default its row count), without a second pass over the data."""
    observation = Observation(name)
    aggs = metrics or [F.count(F.lit(1)).alias("rows")]
    write_parquet(df.observe(observation, *aggs), uri)
    return observation.get


def replace_partitions(df: DataFrame, uri: str, by: str) -> None:
    """Write ``df`` as Parquet partitioned by a column, replacing only the partitions that it has rows for."""
    df.repartition(by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(uri)


def publish_table(df: DataFrame, catalog_root: str, name: str) -> int:
    """Replace a published table entirely, even when the new one is smaller,
    and return the number of rows now published under that name."""
    return int(write_parquet_observed(df, table_uri(catalog_root, name), name=f"publish_{name}")["rows"])


def read_table(spark: SparkSession, catalog_root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_uri(catalog_root, name))


def audit_rows(spark: SparkSession, run_timestamp: dt.datetime, counts: dict[str, int]) -> DataFrame:
    """One audit row per published table with its row count."""
    rows = [(run_timestamp, STAR_STAGE, name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, AUDIT)


def append_audit(df: DataFrame, catalog_root: str) -> None:
    """Append rows to the run history; earlier rows are never touched."""
    df.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT.fields]).coalesce(1).write.mode(
        "append"
    ).parquet(table_uri(catalog_root, AUDIT_TABLE))


def read_audit(spark: SparkSession, catalog_root: str) -> DataFrame:
    return spark.read.schema(AUDIT).parquet(table_uri(catalog_root, AUDIT_TABLE))


VERSION = "version="


def _versions(spark: SparkSession, uri: str) -> list[tuple[int, bool]]:
    """Number of each version folder of a table, and whether it was written to its end."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(uri)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return [
        (int(name.removeprefix(VERSION)), files.exists(jvm.org.apache.hadoop.fs.Path(f"{uri}/{name}/_SUCCESS")))
        for name in names if name.startswith(VERSION)]


def read_latest_version(spark: SparkSession, uri: str) -> DataFrame | None:
    """The last complete version of a table that ``write_next_version`` keeps; None before the first."""
    complete = [number for number, done in _versions(spark, uri) if done]
    return spark.read.parquet(f"{uri}/{VERSION}{max(complete)}") if complete else None


def write_next_version(df: DataFrame, uri: str) -> DataFrame:
    """Write ``df``, which may read the latest version, as the next one, and return it as written.

    A write that fails leaves the latest version as it is. Of two writers that start from the
    same version, the second fails. Older versions are kept until their owner deletes them.
    """
    spark = df.sparkSession
    target = f"{uri}/{VERSION}{1 + max((number for number, _ in _versions(spark, uri)), default=0)}"
    df.write.parquet(target)
    return spark.read.parquet(target)
