"""Structured Streaming forms of the batch jobs.

Each job reads a table folder as a stream of Parquet files, keeps its
progress in a checkpoint folder (so a stop and restart neither loses nor
repeats rows), and writes through an exactly-once sink.  The functions take
the source folder, the output folder and the checkpoint folder as arguments;
``run_*`` wrappers pick fresh folders below the session's checkpoint root.

* De-duplication of redelivered rows uses the stream's keyed state
  (``dropDuplicates``), which Spark keeps in the checkpointed state store.
* Aggregates that must include late rows keep no in-memory state: every
  micro-batch writes its partial sums to its own folder (skipped when that
  batch already committed), and the result sums the committed partials, so
  it equals the batch result whatever the batch boundaries.
* Requests carry all their candidates, so per-request top-k lists are built
  inside ``foreachBatch``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators.cleaning import clean_listings, clean_sales, clean_transactions, parse_meter_readings
from mercata.operators.ranking import score_with, search_calendar, topk_lists
from mercata.plans import pricing, ranking
from mercata.session import new_table_path
from mercata.sources.registry import model_registry


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the tables named ``<name>*.parquet`` in ``folder``, each a Parquet file or a folder of such files."""
    # The braces make every path a pattern, because a stream takes a plain path for a folder.
    path = f"{folder.rstrip('/')}/{{{name}}}{'' if files_per_batch is None else '*'}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: Keyed state lives on disk, so it may outgrow an executor's memory.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start meanwhile keep their state in RocksDB."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ON_DISK)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER) if before is None else spark.conf.set(STATE_PROVIDER, before)


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """Each distinct row once.  The state holds 128 bits of hash for a row, not the row."""
    hashes = {f"_h{seed}": F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in stream.columns]) for seed in (0, 1)}
    return stream.withColumns(hashes).dropDuplicates([*hashes]).drop(*hashes)


def append_to_files(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Run ``stream`` until the source is drained, appending to Parquet files
    through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    with state_on_disk(stream.sparkSession):
        _await(writer.outputMode("append").trigger(availableNow=True).start())


def _complete_attempts(spark: SparkSession, root: str, batch: str = "*") -> dict[str, str]:
    """Folder of the first complete attempt of each batch.

    Spark adds the success marker once all files of a write are in place, so
    an attempt that a crash cut off has none.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id={batch}/attempt=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    attempts = sorted((f.getPath().getParent() for f in files), key=lambda p: p.toString(), reverse=True)
    return {p.getParent().getName(): p.toString() for p in attempts}


def per_batch_folders(root: str, build: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function writing ``build(batch)`` to a folder of its
    own per batch id; a batch already committed is not written again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _complete_attempts(spark, root, str(batch_id)):
            return
        out = build(batch, batch_id)
        out.write.mode("errorifexists").parquet(f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Complete batch outputs, one attempt per batch id."""
    return spark.read.parquet(*_complete_attempts(spark, root).values())


def foreach_batch(stream: DataFrame, fn, checkpoint: str) -> None:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    with state_on_disk(stream.sparkSession):
        _await(writer.trigger(availableNow=True).start())


# --- invoice lines ---------------------------------------------------------


def ingest_invoice_lines(spark: SparkSession, folder: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean invoice lines as they arrive and append each distinct row once."""
    stream = distinct_arrivals(clean_transactions(read_stream(spark, folder, "invoice_lines", files_per_batch)))
    append_to_files(stream, output, checkpoint)
    return spark.read.parquet(output)


def invoice_lines_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_invoice_lines(
        spark, data_dir, new_table_path(spark, "invoice_stream"), new_table_path(spark, "invoice_stream-checkpoint")
    )


# --- meter readings --------------------------------------------------------


def hourly_meter_means(spark: SparkSession, folder: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly mean power and reading counts per meter from a reading stream."""
    parsed = parse_meter_readings(read_stream(spark, folder, "meter_readings", files_per_batch))

    def partial(batch: DataFrame, _batch_id: int) -> DataFrame:
        return (
            batch.where(F.col("ts").isNotNull())
            .groupBy("meter_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(
                F.sum("Global_active_power").alias("_sum"),
                F.count("Global_active_power").alias("_n"),
                F.count(F.lit(1)).alias("_rows"),
            )
        )

    foreach_batch(parsed, per_batch_folders(output, partial), checkpoint)
    parts = read_batches(spark, output)
    return parts.groupBy("meter_id", "hour_start").agg(
        (F.sum("_sum") / F.sum("_n")).alias("mean_power"), F.sum("_rows").cast("long").alias("readings")
    ).select("meter_id", "hour_start", F.when(F.col("mean_power").isNotNull(), F.col("mean_power")).alias("mean_power"), "readings")


def stream_hourly_meter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_meter_means(
        spark, data_dir, new_table_path(spark, "meter_stream"), new_table_path(spark, "meter_stream-checkpoint")
    )


# --- price requests --------------------------------------------------------


REQUEST_DEFAULTS = {"brand_name": "unknown_brand"}


def score_price_requests(
    spark: SparkSession,
    folder: str,
    model: PipelineModel,
    quantiles: dict,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each distinct request once with a model loaded once; intervals
    are -/+ the stored p50 and p90 absolute residuals, lows floored at 0."""
    requests = read_stream(spark, folder, "price_requests", files_per_batch).dropDuplicates(["request_id"])
    with_condition = requests.withColumn("item_condition_id", F.coalesce("item_condition_id", F.lit(1)))
    prepared = clean_listings(with_condition, REQUEST_DEFAULTS)
    p = F.expm1("prediction")
    price = F.when(p < 0, F.lit(0.0)).otherwise(p)
    p50, p90 = float(quantiles["p50"]), float(quantiles["p90"])

    def floor0(c):
        return F.when(c < 0, F.lit(0.0)).otherwise(c)

    scored = model.transform(prepared).select(
        "request_id",
        price.alias("predicted_price"),
    ).select(
        "request_id",
        "predicted_price",
        floor0(F.col("predicted_price") - p50).alias("low_50"),
        (F.col("predicted_price") + p50).alias("high_50"),
        floor0(F.col("predicted_price") - p90).alias("low_90"),
        (F.col("predicted_price") + p90).alias("high_90"),
    )
    append_to_files(scored, output, checkpoint)
    return spark.read.parquet(output)


def price_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the current price model of the registry; one is trained if there is none yet."""
    registry = model_registry(spark, pricing.PRICE_MODEL, data_dir)
    if registry.current() is None:
        pricing.listing_price_model(spark, data_dir)
    model, record = registry.load()
    root = new_table_path(spark, "price_service")
    return score_price_requests(spark, data_dir, model, record["residual_quantiles"], f"{root}/scores", f"{root}/checkpoint")


# --- rank requests ---------------------------------------------------------


def score_rank_requests(
    spark: SparkSession,
    folder: str,
    model: PipelineModel,
    popularity: DataFrame,
    output: str,
    checkpoint: str,
    k: int = 5,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Top-k candidate items per distinct request, scored by the ranker."""
    requests = read_stream(spark, folder, "rank_requests", files_per_batch).dropDuplicates(["request_id"])

    def build(batch: DataFrame, _batch_id: int) -> DataFrame:
        reqs = batch.select("request_id", "received_at", *[c for c in batch.columns if c not in ("request_id", "received_at", "candidates")], "candidates")
        rows = reqs.select(
            "*", F.explode("candidates").alias("_c")
        ).select(
            *[c for c in reqs.columns if c != "candidates"],
            F.col("_c.hotel_cluster").alias("hotel_cluster"),
            F.col("_c.hotel_market").alias("hotel_market"),
            F.col("_c.hotel_country").alias("hotel_country"),
            F.col("_c.orig_destination_distance").alias("orig_destination_distance"),
        ).where(F.col("hotel_cluster").isNotNull())
        for c in ("posa_continent", "user_location_country", "user_location_region", "user_location_city", "channel",
                  "srch_destination_type_id", "hotel_continent"):
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast("int"))
        feats = score_with(search_calendar(rows.withColumn("date_time", F.col("received_at")), "date_time"), popularity, "hotel_cluster", "item_popularity")
        scored = model.transform(feats).withColumn("score", vector_to_array("probability")[1])
        top = topk_lists(scored, "request_id", "hotel_cluster", "score", k)
        empty = F.array().cast("array<int>")
        return reqs.select("request_id").join(top, "request_id", "left").select(
            "request_id",
            F.coalesce("top_k_items", empty).alias("top_k_items"),
            F.coalesce("top_k_scores", F.array().cast("array<double>")).alias("top_k_scores"),
        )

    foreach_batch(requests, per_batch_folders(output, build), checkpoint)
    return read_batches(spark, output)


def rank_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the current ranker of the registry; one is trained if there is none yet."""
    registry = model_registry(spark, ranking.RANKER, data_dir)
    if registry.current() is None:
        ranking.hotel_ranker_training(spark, data_dir)
    model, record = registry.load()
    root = new_table_path(spark, "rank_service")
    return score_rank_requests(spark, data_dir, model, spark.read.parquet(record["item_popularity"]), f"{root}/scores", f"{root}/checkpoint")


# --- store sales quality ---------------------------------------------------


def ingest_store_sales(spark: SparkSession, folder: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    stream = distinct_arrivals(clean_sales(read_stream(spark, folder, "store_sales", files_per_batch)))
    append_to_files(stream, output, checkpoint)
    return spark.read.parquet(output)


def stream_forecast_quality(spark: SparkSession, data_dir: str, holdout_days: int = 42) -> DataFrame:
    """Trailing 7-day pooled sMAPE of the weekday-mean forecast over sales
    ingested as a stream, with an alert above 1.15 x the first holdout week."""
    import datetime as dt

    from mercata.functions.exprs import smape_term

    sales = ingest_store_sales(
        spark, data_dir, new_table_path(spark, "sales_stream"), new_table_path(spark, "sales_stream-checkpoint")
    )
    latest = sales.agg(F.max("Date")).first()[0]
    cutoff = latest - dt.timedelta(days=holdout_days)
    train = sales.where(F.col("Date") <= F.lit(cutoff))
    table = train.where(F.col("Sales").isNotNull()).groupBy("Store", "DayOfWeek").agg(F.avg("Sales").alias("_w"))
    gmean = train.agg(F.avg("Sales")).first()[0]
    rows = sales.where(F.col("Sales").isNotNull()).join(table, ["Store", "DayOfWeek"], "left").withColumn(
        "_p", F.coalesce("_w", F.lit(gmean))
    ).withColumn("_p", F.when(F.col("_p") < 0, F.lit(0.0)).otherwise(F.col("_p")))
    daily = rows.groupBy("Date").agg(
        F.sum(smape_term(F.col("Sales"), F.col("_p"), 2.0)).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    days = daily.where(F.col("Date") > F.lit(cutoff)).select(F.col("Date").alias("_d"))
    # Seven daily totals per holdout date: a bounded join of daily rows.
    window = days.join(daily, (F.col("Date") >= F.date_sub("_d", 6)) & (F.col("Date") <= F.col("_d")))
    per = window.groupBy("_d").agg((F.sum("_s") / F.sum("_n")).alias("smape_7d"), F.sum("_n").alias("rows"))
    first_week = daily.where((F.col("Date") > F.lit(cutoff)) & (F.col("Date") <= F.lit(cutoff + dt.timedelta(days=7)))).agg(
        F.sum("_s") / F.sum("_n")
    ).first()[0]
    return per.select(
        F.col("_d").alias("Date"),
        "smape_7d",
        F.col("rows").cast("long"),
        F.coalesce(F.col("smape_7d") > F.lit(1.15 * (first_week or 0.0)), F.lit(False)).alias("alert"),
    )
