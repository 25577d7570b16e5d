"""Structured Streaming jobs over sales deliveries arriving as files.

Every query keeps its progress in a checkpoint folder, so a stopped query restarts
where it stopped. Row outputs go to a Parquet file sink, whose commit log makes each
micro-batch appear exactly once. Aggregates run in complete mode: their state holds
one row per group (a suburb name and price, or a delivery day) and every micro-batch commits a
full snapshot to a stage store, so readers always see a whole result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arealens.config import GrowthParams, SalesParams
from arealens.functions import round_half_even_long
from arealens.operators.aggregates import exact_median
from arealens.operators.joins import checked_broadcast
from arealens.plans.growth import recent_window
from arealens.plans.sales import (
    has_price,
    is_residential,
    parsed_contract_date,
    parsed_price,
    rejected_sales,
    stage_sales,
)
from arealens.sources.store import StageStore
from arealens.sources.tables import PROPERTY_SALES_SCHEMA


def read_deliveries(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Sales deliveries as a stream: Parquet files landing in `source_dir`, taken oldest
    first, `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(PROPERTY_SALES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _start(writer, checkpoint_dir: str, available_now: bool):
    w = writer.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w


def stage_sales_stream(
    deliveries: DataFrame,
    dim: DataFrame,
    as_of: dt.date,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    params: SalesParams = SalesParams(),
) -> StreamingQuery:
    """Validate each delivery, attach suburbs from the fixed dimension and append the
    staged rows to a Parquet table. Late records (old contract dates) are staged like
    any other; the five-year cut is relative to `as_of`, not to arrival."""
    staged = stage_sales(deliveries, checked_broadcast(dim), as_of, params)
    writer = staged.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
    return _start(writer, checkpoint_dir, available_now).start()


def quarantine_stream(
    deliveries: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    params: SalesParams = SalesParams(),
) -> StreamingQuery:
    """Append records failing nature, price or date validation, with the reason, to a
    quarantine table as deliveries arrive."""
    rejected = rejected_sales(deliveries, params)
    writer = rejected.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
    return _start(writer, checkpoint_dir, available_now).start()


def _snapshot_writer(store_dir: str, stage: str):
    def commit(batch: DataFrame, batch_id: int) -> None:
        store = StageStore(batch.sparkSession, store_dir)
        store.run(f"batch-{batch_id:012d}").write(stage, batch)

    return commit


def sales_activity_stream(
    deliveries: DataFrame,
    dim: DataFrame,
    as_of: dt.date,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    params: SalesParams = SalesParams(),
    growth: GrowthParams = GrowthParams(),
) -> StreamingQuery:
    """Keep the recent sales of each suburb name, counted per price, up to date; records
    arriving long after their contract date still count. State holds one group per suburb
    name and price, so no task holds all of a suburb; each micro-batch commits the whole table."""
    staged = stage_sales(deliveries, checked_broadcast(dim), as_of, params)
    activity = (
        staged.where(recent_window(as_of, growth))
        .groupBy("suburb_name", "price")
        .agg(F.count(F.lit(1)).alias("n"), F.max("contract_date").alias("latest_contract"))
    )
    writer = activity.writeStream.outputMode("complete").foreachBatch(
        _snapshot_writer(store_dir, "sales_activity")
    )
    return _start(writer, checkpoint_dir, available_now).start()


def read_sales_activity(spark: SparkSession, store_dir: str, min_sales: int = 5) -> DataFrame:
    """Count, exact median and latest date per suburb name from the latest committed counts,
    limited to names with enough sales."""
    snap = StageStore(spark, store_dir).current("sales_activity")
    activity = exact_median(
        snap, ["suburb_name"], "price", "median_price", "n_sales", maxima=["latest_contract"], weight="n"
    )
    return activity.where(F.col("n_sales") >= min_sales).select(
        "suburb_name",
        F.col("n_sales").cast("long").alias("n_sales"),
        round_half_even_long("median_price").alias("median_12m"),
        F.col("latest_contract").cast("date").alias("latest_sale"),
    )


def delivery_counts_stream(
    deliveries: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    params: SalesParams = SalesParams(),
) -> StreamingQuery:
    """Per calendar day of publication: records received and records valid (before
    matching). No watermark, so a record published late still counts for its day."""
    valid = (
        is_residential(params)
        & has_price(parsed_price(), params)
        & parsed_contract_date().isNotNull()
    )
    counts = deliveries.groupBy(F.to_date("download_datetime").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(valid).alias("n_valid")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _snapshot_writer(store_dir, "delivery_counts")
    )
    return _start(writer, checkpoint_dir, available_now).start()


def read_delivery_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest committed per-day delivery counts."""
    snap = StageStore(spark, store_dir).current("delivery_counts")
    return snap.select(
        "delivery_date",
        F.col("n_records").cast("long").alias("n_records"),
        F.col("n_valid").cast("long").alias("n_valid"),
    )
