"""Streaming maintenance of the review summary and the calendar audit.

Both read files as they land in a folder and keep running aggregates in
Spark's state store. Progress (which files were read) and state live in the
query's checkpoint folder on shared storage, so a stopped job resumes where
it left off: no file is read twice or skipped.

Each micro-batch emits only the groups it changed (``update`` mode) and
writes them under ``batch_id=<n>`` in the output folder, replacing that
folder if the batch is replayed after a failure, so replays never duplicate
rows. The current table is the latest version of each group.

No watermark is set: a review is counted whatever its date, so no state is
ever dropped for lateness. State holds one small row per listing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomlens.functions import parse_iso_date
from roomlens.operators.profiling import calendar_coverage_aggregates, calendar_coverage_from_counts
from roomlens.sources.schemas import CALENDAR, REVIEWS

BATCH_COLUMN = "batch_id"


def _versioned_writer(output_dir: str):
    """A ``foreachBatch`` sink that replaces the folder of its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def _run(query_builder, checkpoint_dir: str, output_dir: str, available_now: bool = True,
         processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = query_builder.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(_versioned_writer(output_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def review_summary_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming per-listing review aggregate over files in ``landing_dir``."""
    reader = spark.readStream.schema(REVIEWS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reviews = reader.load(landing_dir)
    day = parse_iso_date(F.col("date"))
    return reviews.groupBy("listing_id").agg(
        F.count("id").alias("review_count_raw"), F.min(day).alias("first_review_date"),
        F.max(day).alias("last_review_date"))


def start_review_summary(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining the review summary. With ``available_now`` the query
    processes every file present and stops; otherwise it keeps polling."""
    agg = review_summary_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    return _run(agg, checkpoint_dir, output_dir, available_now, processing_time)


def _versions(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Every batch's rows; an empty typed table before the first batch lands."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        return spark.read.schema(full).parquet(output_dir)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _latest_versions(spark: SparkSession, output_dir: str, keys: list[str], schema: str) -> DataFrame:
    versions = _versions(spark, output_dir, schema)
    value_cols = [c for c in versions.columns if c not in keys and c != BATCH_COLUMN]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def read_review_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current summary: each listing's row from the latest batch that changed it."""
    return _latest_versions(spark, output_dir, ["listing_id"],
                            "listing_id bigint, review_count_raw bigint, first_review_date date, "
                            "last_review_date date")


def calendar_coverage_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming calendar audit counts over files in ``landing_dir``."""
    reader = spark.readStream.schema(CALENDAR).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).agg(*calendar_coverage_aggregates())


def start_calendar_coverage(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                            available_now: bool = True, processing_time: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining the calendar audit counts."""
    agg = calendar_coverage_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    return _run(agg, checkpoint_dir, output_dir, available_now, processing_time)


def read_calendar_coverage(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current audit row, from the counts of the latest batch."""
    counts = _versions(spark, output_dir, "total_rows bigint, price_null_count bigint, "
                       "adjusted_price_null_count bigint, available_t bigint, available_f bigint")
    value_cols = [c for c in counts.columns if c != BATCH_COLUMN]
    latest = counts.agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_v"))
    return calendar_coverage_from_counts(latest.select(*[F.col(f"_v.{c}").alias(c) for c in value_cols]))
