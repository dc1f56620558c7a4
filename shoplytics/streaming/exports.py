"""Structured Streaming over the nightly order export.

Export files arrive in a folder, oldest batch first. Three incremental jobs
keep their tables current as files arrive:

* ``run_transaction_master_stream``: the transaction master,
* ``run_campaign_conversions_stream``: campaign conversions,
* ``run_daily_orders_stream``: daily order counts and subtotals, with rows
  exported too late set aside.

Common design. Each micro-batch is merged into stored tables by order, in the
JVM, with ``foreachBatch``:

1. the batch's newest export time per order is compared with the export time
   already recorded for the order (a narrow versions table: order, export
   time, batch id);
2. orders whose batch rows are older than the recorded export are left
   alone, so an old export arriving late changes nothing; orders with a
   newer export are replaced by its rows; rows of the recorded export itself
   (a batch loaded twice, an export split over files) are added to it;
3. only the changed orders are recomputed, and their rows are written as one
   delta folder per table and micro-batch, named by the batch id.

A replayed micro-batch overwrites its own delta folders, and the streaming
checkpoint records the offsets, so a restart neither loses nor repeats a
batch. The current table is the newest delta of each order.

Batches look up what is stored, so their cost would grow with the number of
deltas. Every ``compact_every`` batches the state is therefore compacted to its
current rows, from which later batches and readers go on (``streaming.state``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.plans import attribution, orders
from shoplytics.sources.schemas import ORDER_LINES_SCHEMA
from shoplytics.streaming.state import HEADERS, VERSIONS, StreamState, best_headers, compact_before

LINES = "lines"
#: What the stored lines keep of the export: all that sales are made from, without the addresses.
LINES_SCHEMA = T.StructType([f for f in ORDER_LINES_SCHEMA if f.name in orders.SALE_COLUMNS])
#: Batches after which a stream compacts its state, unless told otherwise.
COMPACT_EVERY = 30


def export_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The export folder as a stream of order-line rows with the declared schema."""
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def current_rows(state: StreamState, table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``table`` from each order's newest recorded batch."""
    return state.newest_rows(table, schema).select(*schema.fieldNames())


def _continued_orders(state: StreamState, batch: DataFrame, again: DataFrame) -> DataFrame:
    """Those of the orders ``again`` (with their recorded export time) for which the batch has lines not stored yet."""
    keys = T.StructType([f for f in LINES_SCHEMA if f.name in ("order_name", "line_no")])
    sent = batch.select("order_name", "exported_at", "line_no").join(again, ["order_name", "exported_at"], "left_semi")
    return sent.join(current_rows(state, LINES, keys), ["order_name", "line_no"], "left_anti").select("order_name").distinct()


def merge_batch_rows(state: StreamState, batch: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Current export rows of the orders a micro-batch changes, with their export time.

    Also returns the lists of orders that it keeps in memory until the caller releases them.

    Older exports than the recorded one are ignored; a newer export replaces
    the order; new lines of the recorded export are added to the stored rows.
    Which orders change is found from their keys alone, before any whole row is
    read. So only rows that are stored in the end are shuffled, once, and a batch
    that changes few orders shuffles none of its other rows.
    """
    incoming = batch.groupBy("order_name").agg(F.max("exported_at").alias("exported_at"))
    known = state.versions().select("order_name", F.col("exported_at").alias("_held"))
    decided = incoming.join(known, "order_name", "left")
    newer = decided.where("_held IS NULL OR exported_at > _held").select("order_name")
    again = decided.where("exported_at = _held").select("order_name", "exported_at")
    # An export continues from an earlier micro-batch when it is split over
    # files; a batch that is merely loaded twice has no new line.
    continued = _continued_orders(state, batch, again).persist()
    if continued.count():
        prior = current_rows(state, LINES, LINES_SCHEMA).join(continued, "order_name", "left_semi")
        batch = batch.unionByName(prior)
    changed = newer.unionByName(continued).persist()
    changed.count()  # once it is in memory, its size decides how the batch is joined
    return orders.current_order_lines(batch.join(changed, "order_name", "left_semi")), [continued, changed]


def _record_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, outputs) -> None:
    """Write the changed orders' rows, each output's delta and, last, their versions."""
    state = StreamState(spark, root, batch_id)
    batch = batch.select(*LINES_SCHEMA.fieldNames()).persist()
    try:
        lines, kept = merge_batch_rows(state, batch)
        lines.persist()
        state.write(lines, LINES, batch_id)
        for table, build in outputs.items():
            state.write(build(lines), table, batch_id)
        versions = lines.groupBy("order_name").agg(F.max("exported_at").alias("exported_at"))
        # Versions go last: a delta counts only once its versions exist.
        state.write(versions, VERSIONS, batch_id)
        lines.unpersist()
        for listed in kept:
            listed.unpersist()
    finally:
        batch.unpersist()


def _run(spark, source_dir, root, checkpoint, record, files_per_batch, compact_every, query_name):
    """Record all files now in ``source_dir``, batch by batch, compacting the state between two batches when due."""

    def each_batch(df: DataFrame, batch_id: int) -> None:
        compact_before(spark, root, batch_id, compact_every)
        record(df, batch_id)

    query = (
        export_stream(spark, source_dir, files_per_batch)
        .writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _run_by_order(spark, source_dir, root, checkpoint, outputs, files_per_batch, compact_every, query_name):
    record = lambda df, batch_id: _record_batch(spark, root, df, batch_id, outputs)
    _run(spark, source_dir, root, checkpoint, record, files_per_batch, compact_every, query_name)


def _tm_of(staff_rules: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def build(lines: DataFrame) -> DataFrame:
        return orders.transaction_master_of_current(lines, staff_rules)

    return build


def _schema_of(spark: SparkSession, build) -> T.StructType:
    return build(spark.createDataFrame([], LINES_SCHEMA)).schema


def run_transaction_master_stream(
    spark: SparkSession,
    source_dir: str,
    staff_rules: DataFrame,
    state_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process every export file now in ``source_dir``; return the current transaction master."""
    build = _tm_of(staff_rules)
    _run_by_order(spark, source_dir, state_root, checkpoint, {"transaction_master": build}, files_per_batch, compact_every, "tm_stream")
    return stored_transaction_master(spark, staff_rules, state_root)


def stored_transaction_master(spark: SparkSession, staff_rules: DataFrame, state_root: str) -> DataFrame:
    """The transaction master as the stream's stored state has it now."""
    return current_rows(StreamState(spark, state_root), "transaction_master", _schema_of(spark, _tm_of(staff_rules)))


def run_campaign_conversions_stream(
    spark: SparkSession,
    source_dir: str,
    staff_rules: DataFrame,
    calendar: DataFrame,
    audience_long: DataFrame,
    state_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process every export file now in ``source_dir``; return current campaign conversions.

    The campaign calendar and recipient list are fixed for the run and are
    checkpointed once, so micro-batches do not recompute them. Each changed
    order's conversions are stored as its contribution per (campaign, code,
    sku); the result sums the current contributions.
    """
    calendar = calendar.select("campaign", "sku", "day", "code").distinct().checkpoint()
    audience_long = audience_long.checkpoint()
    tm_of = _tm_of(staff_rules)

    def contributions(lines: DataFrame) -> DataFrame:
        # The lists are far larger than a batch; only those of campaigns live on its days are looked up.
        days = lines.select(F.to_date("created_at").alias("day")).distinct()
        live = calendar.join(days, "day", "left_semi").select("campaign").distinct()
        recipients = audience_long.join(F.broadcast(live), "campaign", "left_semi")
        conv = attribution.converting_lines(tm_of(lines), calendar, recipients)
        return conv.groupBy("order_name", "campaign", "code", "sku").agg(F.sum("quantity").cast("bigint").alias("units"))

    _run_by_order(spark, source_dir, state_root, checkpoint, {"contributions": contributions}, files_per_batch, compact_every, "conv_stream")
    current = current_rows(StreamState(spark, state_root), "contributions", _schema_of(spark, contributions))
    return current.groupBy("campaign", "code", "sku").agg(F.sum("units").cast("bigint").alias("units"))


# --- daily orders ------------------------------------------------------------
# A day closes this many days after it ends; rows exported later are late.
CLOSE_AFTER_DAYS = 30
_HEADER_SCHEMA = T.StructType(
    [
        T.StructField("order_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("subtotal", T.DecimalType(18, 2)),
        T.StructField("batch_id", T.LongType()),
    ]
)


def is_late_row(close_after_days: int = CLOSE_AFTER_DAYS):
    """Exported after its created date + (close_after_days + 1) days at midnight."""
    closes = F.to_timestamp_ntz(F.date_add(F.to_date(F.col("created_at")), close_after_days + 1))
    return F.col("exported_at") > closes


def daily_orders_from(recorded: DataFrame) -> DataFrame:
    """Orders and subtotal per created date from the recorded order headers."""
    best = best_headers(recorded)
    return best.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("subtotal").cast("decimal(38,2)").alias("subtotal"),
    )


def run_daily_orders_stream(
    spark: SparkSession,
    source_dir: str,
    state_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    compact_every: int = COMPACT_EVERY,
    close_after_days: int = CLOSE_AFTER_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Process every export file now in ``source_dir``; return (daily figures, late rows).

    A row is late when exported after its created date + ``close_after_days``
    + 1 days at midnight; late rows go to their own output and change no
    figure. Each order counts with the header of its newest on-time export;
    a micro-batch records only headers better than the order's recorded one.
    """
    columns = [c for c in _HEADER_SCHEMA.fieldNames() if c != "batch_id"]

    def record(df: DataFrame, batch_id: int) -> None:
        state = StreamState(spark, state_root, batch_id)
        df = df.withColumn("_late", is_late_row(close_after_days)).persist()
        try:
            state.write(df.where(F.col("_late")).drop("_late"), "late_rows", batch_id)
            heads = df.where(~F.col("_late") & orders.is_header(F.col("subtotal"))).select(
                "order_name", "exported_at", "line_no", F.to_date("created_at").alias("day"), "subtotal"
            )
            held = best_headers(state.read(HEADERS, _HEADER_SCHEMA))
            better = best_headers(heads).join(
                held.select("order_name", F.col("exported_at").alias("_at"), F.col("line_no").alias("_ln")),
                "order_name",
                "left",
            ).where(
                F.col("_at").isNull()
                | (F.col("exported_at") > F.col("_at"))
                | ((F.col("exported_at") == F.col("_at")) & (F.col("line_no") < F.col("_ln")))
            )
            state.write(better.select(*columns), HEADERS, batch_id)
        finally:
            df.unpersist()

    _run(spark, source_dir, state_root, checkpoint, record, files_per_batch, compact_every, "daily_orders_stream")
    state = StreamState(spark, state_root)
    return daily_orders_from(state.read(HEADERS, _HEADER_SCHEMA).select(*columns)), state.read("late_rows", ORDER_LINES_SCHEMA).drop("batch_id")
