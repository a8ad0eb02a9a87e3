"""The streaming summaries equal their batch versions after restarts."""

from pyspark.sql import functions as F

from roomlens.operators import enrichment, profiling
from roomlens.streaming import summaries
from roomlens.sources.schemas import CALENDAR, REVIEWS


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEWS)


def test_review_summary_stream_matches_batch_after_restart(spark, scratch):
    first = [(1, 10, "2025-01-01", 5, "ok"), (1, 10, "2025-01-01", 5, "ok"), (2, 11, "unknown", 6, None)]
    later = [(1, 12, "2025-02-30", 7, "late"), (3, 13, "2025-10-05", 8, "after scrape"), (2, None, "2020-01-01", 9, "x")]
    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    _reviews(spark, first).write.mode("append").parquet(landing)
    summaries.start_review_summary(spark, landing, checkpoint, output).awaitTermination()
    _reviews(spark, later).write.mode("append").parquet(landing)
    summaries.start_review_summary(spark, landing, checkpoint, output).awaitTermination()
    summaries.start_review_summary(spark, landing, checkpoint, output).awaitTermination()
    streamed = {tuple(r) for r in summaries.read_review_summary(spark, output).collect()}
    batch = {tuple(r) for r in enrichment.review_summary(_reviews(spark, first + later)).collect()}
    assert streamed == batch


def test_calendar_coverage_stream_matches_batch(spark, scratch):
    rows = [(1, "2025-09-26", "t", None, None, 1, 30), (1, "2025-09-26", "f", "$90.00", None, 1, 30),
            (2, "2025-09-27", "x", None, None, None, None)]
    landing, checkpoint, output = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    spark.createDataFrame(rows[:2], CALENDAR).write.mode("append").parquet(landing)
    summaries.start_calendar_coverage(spark, landing, checkpoint, output).awaitTermination()
    spark.createDataFrame(rows[2:], CALENDAR).write.mode("append").parquet(landing)
    summaries.start_calendar_coverage(spark, landing, checkpoint, output).awaitTermination()
    streamed = summaries.read_calendar_coverage(spark, output).first().asDict()
    batch = profiling.calendar_coverage(spark.createDataFrame(rows, CALENDAR)).first().asDict()
    assert streamed == batch
    assert batch["available_other"] == 1


def test_summary_before_any_batch_is_empty(spark, scratch):
    assert summaries.read_review_summary(spark, f"{scratch}/nothing").count() == 0
    assert summaries.read_review_summary(spark, f"{scratch}/nothing").columns == [
        "listing_id", "review_count_raw", "first_review_date", "last_review_date"]
