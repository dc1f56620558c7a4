"""Stored tables of a stream: a snapshot, and one delta per micro-batch since.

Layout below a stream's state folder::

    <table>/batch_id=<n>/        the rows that batch n wrote
    snapshots/<name>/<table>/    a table as it stood after some batch
    current/<name>               an empty file that puts a snapshot into use

A snapshot's name starts with the number of the last batch in it. It comes into
use in one step once it is whole (``sources.versions``). So a compaction that is
stopped halfway changes nothing, and readers see the state either as it was or
compacted. Nothing reads the deltas that a snapshot contains; their owner may
remove them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.sources.sinks import fresh_folder
from shoplytics.sources.versions import names_in, new_version, use_version, version_number, versions_in_use

VERSIONS = "versions"
HEADERS = "order_headers"
#: Tables that only grow and are never looked up by a batch.
KEPT_AS_DELTAS = ("late_rows",)
_VERSIONS_SCHEMA = T.StructType([T.StructField("order_name", T.StringType()), T.StructField("exported_at", T.TimestampNTZType())])


class StreamState:
    """The tables below ``root`` as they stand when the object is made, or as they stood before a batch.

    A batch that runs again after a stop must not see what it wrote the first
    time; it reads the state ``before`` its own number.
    """

    def __init__(self, spark: SparkSession, root: str, before: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.before = before
        names = [n for n in versions_in_use(spark, self.root) if before is None or version_number(n) < before]
        self.snapshot = names[-1] if names else None
        self.upto = version_number(self.snapshot) if self.snapshot else -1
        self.tables = [n for n in names_in(spark, self.root) if n not in ("current", "snapshots")]
        self.batches = {t: self._batches(t) for t in self.tables}
        if VERSIONS in self.tables:
            whole = {n for n in self.batches[VERSIONS] if self._is_whole(n)}
            self.batches = {t: [n for n in batches if n in whole] for t, batches in self.batches.items()}

    def _batches(self, table: str) -> list[int]:
        numbers = (int(n.split("=")[1]) for n in names_in(self.spark, f"{self.root}/{table}") if n.startswith("batch_id="))
        after = -1 if table in KEPT_AS_DELTAS else self.upto
        return sorted(n for n in numbers if n > after and (self.before is None or n < self.before))

    def _is_whole(self, batch_id: int) -> bool:
        """Whether the versions of a batch, which it writes last, are all there and not still in a writer's own folder."""
        return not names_in(self.spark, f"{self.root}/{VERSIONS}/batch_id={batch_id}/_temporary")

    @property
    def since_snapshot(self) -> list[int]:
        """Numbers of the batches after the snapshot."""
        return sorted({n for t, batches in self.batches.items() if t not in KEPT_AS_DELTAS for n in batches})

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of the snapshot and of all later deltas, with the ``batch_id`` that wrote them."""
        paths = [f"{self.root}/{table}/batch_id={n}" for n in self.batches.get(table, [])]
        if self.snapshot and table not in KEPT_AS_DELTAS:
            paths.insert(0, f"{self.root}/snapshots/{self.snapshot}/{table}")
        if schema is None:
            return self.spark.read.parquet(*paths)
        full = T.StructType([f for f in schema.fields if f.name != "batch_id"] + [T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(full).parquet(*paths) if paths else self.spark.createDataFrame([], full)

    def versions(self) -> DataFrame:
        """Per order, the export time and batch of its newest rows."""
        newest = F.max_by(F.struct("exported_at", "batch_id"), "batch_id").alias("v")
        return self.read(VERSIONS, _VERSIONS_SCHEMA).groupBy("order_name").agg(newest).select("order_name", "v.*")

    @cached_property
    def _replaced(self) -> DataFrame:
        """Orders that several batches recorded, with the ``newest`` of these batches.

        Written to a scratch folder, so that joins know how few they are.
        """
        recorded = self.read(VERSIONS, _VERSIONS_SCHEMA).groupBy(F.col("order_name").alias("replaced_order"))
        several = recorded.agg(F.max("batch_id").alias("newest"), F.count("*").alias("batches")).where("batches > 1").drop("batches")
        path = fresh_folder(self.spark, "replaced-orders")
        several.write.parquet(path)
        return self.spark.read.schema(several.schema).parquet(path)

    def newest_rows(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of ``table`` from the batch that last changed their order, with its ``batch_id``.

        Only orders that were recorded again have other rows. These are dropped
        by a list of such orders, so the table itself is not shuffled unless
        that list is long.
        """
        rows = self.read(table, schema)
        if len(self.batches.get(VERSIONS, [])) + bool(self.snapshot) < 2:
            return rows
        older = (F.col("order_name") == F.col("replaced_order")) & (F.col("batch_id") < F.col("newest"))
        return rows.join(self._replaced, older, "left_anti")

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Store what a batch has for ``table``, in place of what a stopped run of the same batch left."""
        stamped = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        stamped.write.mode("overwrite").parquet(f"{self.root}/{table}/batch_id={int(batch_id)}")


def best_headers(headers: DataFrame) -> DataFrame:
    """Per order, the header of its newest export, lowest line first."""
    key = F.struct(F.col("exported_at"), (-F.col("line_no")).alias("minus_line"))
    best = F.max_by(F.struct(*[c for c in headers.columns if c != "order_name"]), key).alias("h")
    return headers.groupBy("order_name").agg(best).select("order_name", "h.*")


def _compact(state: StreamState) -> None:
    if not state.since_snapshot:
        return
    name = new_version(state.since_snapshot[-1])
    for table in state.tables:
        if table in KEPT_AS_DELTAS:
            continue
        rows = state.versions() if table == VERSIONS else best_headers(state.read(table)) if table == HEADERS else state.newest_rows(table)
        rows.write.parquet(f"{state.root}/snapshots/{name}/{table}")
    use_version(state.spark, state.root, name)


def compact_before(spark: SparkSession, root: str, batch_id: int, max_deltas: int) -> None:
    """Compact the state before batch ``batch_id`` if it has ``max_deltas`` deltas or more.

    For use at the start of that batch: by then all earlier ones are committed.
    """
    state = StreamState(spark, root, batch_id)
    if len(state.since_snapshot) >= max_deltas:
        _compact(state)


def compact_state(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Compact a stream's state up to the last batch that its ``checkpoint`` has committed.

    A later batch may have written its deltas without being committed. It will
    run again, so it stays out of the snapshot. Does nothing if no batch was
    committed since the last compaction.
    """
    committed = [int(n) for n in names_in(spark, f"{checkpoint.rstrip('/')}/commits") if n.isdigit()]
    if committed:
        _compact(StreamState(spark, root, max(committed) + 1))
