"""Structured Streaming jobs over a landing folder of transaction lines.

Files land in a folder (Parquet files with the ``trade_lines`` columns); each
job reads them as a stream in arrival order and keeps its progress, and any
aggregation state, in its checkpoint folder.

Output is written per micro-batch into ``<output>/batch_id=<n>/``, replacing
that partition only.  A batch that is replayed after a failure (Spark replays
a batch with the same id and the same files) therefore overwrites its own
earlier attempt: a restart neither loses nor repeats lines.  Aggregations run
in update mode, so each batch writes the keys it changed; the current result
is, per key, the row of the latest batch (:func:`latest_rows`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.functions.text import file_name
from tradelens.operators import questions as q
from tradelens.operators.cleaning import STATUSES, classify, cleaned_text, counters_of, typed_columns
from tradelens.schema import BAD_YEAR, EMITTED, PARSE_ERROR, TRADE_FIELDS, TRADE_LINES_SCHEMA
from tradelens.sources.tables import spread

BATCH = "batch_id"
WINDOWS_SCHEMA = "window_start timestamp, lines long, " + "".join(f"{s.lower()} long, " for s in STATUSES) + f"{BATCH} long"
#: The newest window start in microseconds, and the first batch whose counts may still be needed.
PROGRESS_SCHEMA = "newest long, first_open long"
#: State that grows with the data stays out of the JVM's heap, and a write needs no look-up to keep a row count.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
COUNTERS_SCHEMA = "skipped_header long, parse_error long, bad_year long, emitted long"


def landing_stream(
    spark: SparkSession,
    landing: str,
    files_per_batch: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Stream of landed lines from Parquet files arriving under ``landing``
    (a folder, or a glob such as ``<root>/*``), oldest files first.

    A micro-batch has one task per file split.  When files land as few small
    files, ``spread_to`` round-robins each batch over that many tasks before
    the CPU-bound parsing; leave it unset when batches hold many files.
    """
    reader = spark.readStream.schema(TRADE_LINES_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.parquet(landing)
    return stream.repartition(spread_to) if spread_to else stream


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partition: str | None = None) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing
    only that partition (idempotent when the batch is replayed)."""
    parts = [BATCH] + ([extra_partition] if extra_partition else [])
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (update-mode results)."""
    return _latest(read_batches(spark, path), keys)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    last = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def _start(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ----------------------------------------------------------------- cleaning


def clean_batch(batch: DataFrame, output: str, batch_id: int) -> dict[str, int]:
    """Clean one batch of landed lines in a single pass.

    Cleaned and rejected lines are written together into
    ``<output>/lines/batch_id=<n>/kind=cleaned|quarantine``; the four counters
    are collected by an observation during that write and stored in
    ``<output>/counters/batch_id=<n>``.  Returns the batch's counters.
    """
    spark = batch.sparkSession
    c = classify(spread(batch), keep=("line_id", "src_file", "line_no", "value"))
    seen = Observation(f"cleaning-{batch_id}")
    c = c.observe(seen, *counters_of(STATUSES[1:]))
    kept = c.where(F.col("status").isin(EMITTED, PARSE_ERROR, BAD_YEAR))
    emitted = F.col("status") == F.lit(EMITTED)
    typed = dict(zip(TRADE_FIELDS, typed_columns(F.col("fields"), F.col("year"))))
    rows = kept.select(
        F.when(emitted, F.lit("cleaned")).otherwise(F.lit("quarantine")).alias("kind"),
        "line_id",
        F.when(emitted, cleaned_text(typed)).alias("cleaned"),
        F.when(~emitted, F.col("src_file")).alias("src_file"),
        F.when(~emitted, F.col("line_no")).alias("line_no"),
        F.when(~emitted, F.col("value")).alias("value"),
        F.when(~emitted, F.col("status")).alias("reason"),
    )
    write_batch(rows, f"{output}/lines", batch_id, extra_partition="kind")
    counters = {k: int(v) for k, v in seen.get.items()}
    write_batch(spark.createDataFrame([counters], COUNTERS_SCHEMA), f"{output}/counters", batch_id)
    return counters


def start_clean_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Clean lines as files land (see :func:`clean_batch`); running totals of
    the counters are their sum over batches (:func:`stream_counters`)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean_batch(batch, output, batch_id)

    stream = landing_stream(spark, landing, files_per_batch, spread_to)
    return _start(stream, checkpoint, handle, "append", available_now, None)


def stream_cleaned(spark: SparkSession, output: str) -> DataFrame:
    """Cleaned lines written so far: ``line_id, cleaned``."""
    rows = read_batches(spark, f"{output}/lines")
    return rows.where(F.col("kind") == "cleaned").select("line_id", "cleaned")


def stream_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rejected lines written so far, as in the batch quarantine."""
    rows = read_batches(spark, f"{output}/lines")
    return rows.where(F.col("kind") == "quarantine").select(
        "line_id", "src_file", "line_no", "value", "reason"
    )


def stream_counters(spark: SparkSession, output: str) -> DataFrame:
    """Running totals of the four cleaning counters."""
    names = [s.lower() for s in STATUSES[1:]]
    return read_batches(spark, f"{output}/counters").agg(*[F.sum(n).alias(n) for n in names])


# ------------------------------------------------------------ aggregations


def _start_update(
    spark: SparkSession,
    aggregated: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return _start(aggregated, checkpoint, handle, "update", available_now)


def start_count_by_year_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Per-year counts of strict ten-field lines with an integer year, kept
    as state; every batch publishes the years it changed."""
    rows = q.strict_rows(q.question_rows(landing_stream(spark, landing, files_per_batch, spread_to), keep_value=False))
    counts = rows.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    return _start_update(spark, counts, output, checkpoint, available_now)


def start_brazil_mean_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Brazil's price sum and count per year, kept as state."""
    priced = q.brazil_prices(landing_stream(spark, landing, files_per_batch, spread_to))
    sums = priced.groupBy("year").agg(
        q.price_total(F.col("price")).alias("price_total"), F.count("price").alias("n")
    )
    return _start_update(spark, sums, output, checkpoint, available_now)


def brazil_means(spark: SparkSession, output: str) -> DataFrame:
    """Current ``year, avg_price, n`` of :func:`start_brazil_mean_stream`."""
    latest = latest_rows(spark, output, ["year"])
    return latest.select("year", (F.col("price_total") / F.col("n")).alias("avg_price"), "n")


def start_amount_range_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Smallest and largest amount per (year, country), kept as state."""
    ranges = q.amount_range_by_year_country(landing_stream(spark, landing, files_per_batch, spread_to))
    return _start_update(spark, ranges, output, checkpoint, available_now)


def start_arrival_window_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
    spread_to: int | None = None,
    window: str = "1 hour", delay: str = "1 hour",
) -> StreamingQuery:
    """Cleaning outcome counts per tumbling window of arrival time.

    The watermark trails the latest arrival by ``delay``; files land in
    arrival order, so no line is behind it, and the state of a window is
    dropped once the watermark passes its end.

    Every batch writes the windows it changed to ``<output>/counts``.  A window
    is also written to ``<output>/finished``, once, by the first batch that
    shows a window starting ``delay`` or more after its end.  ``<output>/progress``
    holds what the next batch must know, so it reads no counts of windows long finished.
    """
    lines = landing_stream(spark, landing, files_per_batch, spread_to).withWatermark("arrived_at", delay)
    c = classify(lines, keep=("arrived_at",))
    counts = c.groupBy(F.window("arrived_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), *counters_of(STATUSES)
    )
    out = counts.select(F.col("w.start").alias("window_start"), "lines", *[s.lower() for s in STATUSES])
    closed_at = F.expr(f"window_start + interval {window} + interval {delay}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{output}/counts", batch_id)
        before, since = _progress(spark, output, batch_id)
        rows = spark.read.schema(WINDOWS_SCHEMA).parquet(f"{output}/counts").where(F.col(BATCH).between(since, batch_id))
        seen = _latest(rows.withColumn("written", F.col(BATCH)), ["window_start"])
        newest = seen.agg(F.max(F.unix_micros("window_start"))).first()[0]
        newest = max((x for x in (before, newest) if x is not None), default=None)
        closed = F.unix_micros(closed_at)
        first_open = seen.where(closed > F.lit(newest)).agg(F.min("written")).first()[0]
        passed = (newest, batch_id if first_open is None else first_open)
        done = seen.where((closed <= F.lit(newest)) & (F.lit(before is None) | (closed > F.lit(before))))
        write_batch(spark.createDataFrame([passed], PROGRESS_SCHEMA), f"{output}/progress", batch_id)
        write_batch(done.drop("written"), f"{output}/finished", batch_id)

    return _start(out, checkpoint, handle, "update", available_now)


def _progress(spark: SparkSession, output: str, batch_id: int) -> tuple[int | None, int]:
    """PROGRESS_SCHEMA as of the batch before."""
    if not batch_id:
        return None, 0
    try:
        return tuple(spark.read.schema(PROGRESS_SCHEMA).parquet(f"{output}/progress/{BATCH}={batch_id - 1}").first())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The stream began without this table.
        rows = spark.read.schema(WINDOWS_SCHEMA).parquet(f"{output}/counts").where(F.col(BATCH) < batch_id)
        return rows.agg(F.max(F.unix_micros("window_start"))).first()[0], 0


def arrival_windows(spark: SparkSession, output: str) -> DataFrame:
    """Current counts of all windows, those still open included."""
    return _latest(spark.read.schema(WINDOWS_SCHEMA).parquet(f"{output}/counts"), ["window_start"])


def finished_windows(spark: SparkSession, output: str) -> DataFrame:
    """Counts of the windows that the stream has passed; these no longer change."""
    return spark.read.schema(WINDOWS_SCHEMA).parquet(f"{output}/finished").drop(BATCH)


def start_dedup_clean_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Cleaned lines, one per (file_name, line_no, cleaned), with the
    smallest line_id seen; a re-delivery repeating a line adds nothing new.

    The seen combinations are the aggregation state (kept for good, since a
    re-delivery may come weeks later; a RocksDB state store keeps that state
    off the heap at scale).  The state also holds the time of the batch that
    brought the smallest line_id, so a batch writes only combinations that are
    new, or whose line_id became smaller.
    """
    lines = landing_stream(spark, landing, files_per_batch, spread_to)
    c = classify(lines, keep=("line_id", "src_file", "line_no"))
    emitted = c.where(F.col("status") == F.lit(EMITTED))
    typed = emitted.select(
        "line_id", "src_file", "line_no", *typed_columns(F.col("fields"), F.col("year"))
    )
    keyed = typed.select(
        F.struct("line_id", F.current_timestamp().alias("batch_time")).alias("seen"),
        file_name("src_file").alias("file_name"), "line_no", cleaned_text().alias("cleaned"),
    )
    firsts = keyed.groupBy("file_name", "line_no", "cleaned").agg(F.min("seen").alias("first"))
    new = firsts.where(F.col("first.batch_time") == F.current_timestamp())
    rows = new.select("file_name", "line_no", "cleaned", "first.line_id")
    with _settings(spark, STATE_CONF):
        return _start_update(spark, rows, output, checkpoint, available_now)


def dedup_result(spark: SparkSession, output: str) -> DataFrame:
    """Current ``line_id, file_name, line_no, cleaned`` of the dedup stream."""
    rows = read_batches(spark, output)
    return rows.groupBy("file_name", "line_no", "cleaned").agg(F.min("line_id").alias("line_id")).select(
        "line_id", "file_name", "line_no", "cleaned"
    )


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for a stream started inside; a stream keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")

