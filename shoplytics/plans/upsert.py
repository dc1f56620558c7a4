"""Incremental maintenance of the stored transaction master.

An export batch carries complete new versions of the orders it names. Merging
replaces the stored lines of those orders, unless a newer export of an order
was merged before, and rewrites only the months in which an order changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.plans.orders import TRANSACTION_COLUMNS, transaction_master
from shoplytics.sources.schemas import ORDER_LINES_SCHEMA
from shoplytics.sources.versions import names_in, new_version, use_version, version_number, versions_in_use

_MONTH = "date_format(created_at, 'yyyy-MM')"
LINES, ORDERS = "lines", "orders"
_ORDER_SCHEMA = "order_name string, exported_at timestamp_ntz"


class StoredMaster:
    """The transaction master below ``root``, kept by month of ``created_at``.

    Beside the lines stands a row for each order with the time of the export
    that was merged last. It stays when an export leaves no line in the table, so
    an older export that comes later can't bring lines back. Both tables consist
    of one folder a month; a version lists the folders that make it up. A merge
    writes new folders for the months that it changes, and a new list.
    """

    def __init__(self, spark: SparkSession, root: str, staff_rules: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staff_rules = staff_rules

    def _folders(self) -> dict[tuple[str, str], str]:
        """Folder of each (table, month) of the version in use."""
        names = versions_in_use(self.spark, self.root)
        if not names:
            return {}
        rows = self.spark.read.schema("kind string, month string, path string").json(f"{self.root}/lists/{names[-1]}")
        return {(r.kind, r.month): r.path for r in rows.collect()}

    def _table(self, folders: dict[tuple[str, str], str], kind: str, schema, months: set[str] | None = None) -> DataFrame:
        """Rows of some or all months, with their ``month``."""
        paths = [p for (k, m), p in folders.items() if k == kind and (months is None or m in months)]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("month", F.lit(None).cast("string"))
        month = F.regexp_extract(F.col("_metadata.file_path"), "/month=([0-9-]+)/", 1)
        return self.spark.read.schema(schema).parquet(*paths).withColumn("month", month)

    def _line_schema(self):
        return transaction_master(self.spark.createDataFrame([], ORDER_LINES_SCHEMA), self.staff_rules).schema

    def read(self) -> DataFrame:
        """The current transaction master."""
        return self._table(self._folders(), LINES, self._line_schema()).select(*TRANSACTION_COLUMNS)

    def merge(self, batch: DataFrame) -> list[str]:
        """Merge export rows; return the months that were written.

        Of each order the newest export in ``batch`` counts, and only if it is
        newer than the one merged last. So batches may come late, in any order
        and repeatedly. An order's export must lie in one batch as a whole.
        """
        folders = self._folders()
        held = self._table(folders, ORDERS, _ORDER_SCHEMA)
        incoming = batch.groupBy("order_name").agg(F.max("exported_at").alias("exported_at"), F.max_by(F.expr(_MONTH), "exported_at").alias("month"))
        newer = incoming.join(held.select("order_name", F.col("exported_at").alias("merged"), F.col("month").alias("old_month")), "order_name", "left")
        newer = newer.where("merged IS NULL OR exported_at > merged")
        version = new_version(max((version_number(n) for n in versions_in_use(self.spark, self.root)), default=0) + 1)
        newer.write.parquet(f"{self.root}/changes/{version}")
        changes = self.spark.read.schema(newer.schema).parquet(f"{self.root}/changes/{version}")
        months = {r[0] for r in changes.select(F.explode(F.array("month", "old_month")).alias("m")).where("m IS NOT NULL").distinct().collect()}
        if not months:
            return []

        fresh = transaction_master(batch.join(changes.select("order_name", "exported_at"), ["order_name", "exported_at"]), self.staff_rules)
        parts = {
            LINES: (self._table(folders, LINES, fresh.schema, months), fresh.withColumn("month", F.expr(_MONTH))),
            ORDERS: (self._table(folders, ORDERS, _ORDER_SCHEMA, months), changes.select("order_name", "exported_at", "month")),
        }
        for kind, (old, new) in parts.items():
            path = f"{self.root}/{kind}/{version}"
            kept = old.join(changes.select("order_name"), "order_name", "left_anti")
            kept.unionByName(new).hint("rebalance", "month").write.partitionBy("month").parquet(path)
            written = {n.removeprefix("month=") for n in names_in(self.spark, path) if n.startswith("month=")}
            folders = {k: p for k, p in folders.items() if k[0] != kind or k[1] not in months}
            folders |= {(kind, m): f"{path}/month={m}" for m in written}
        listed = self.spark.createDataFrame([(k, m, p) for (k, m), p in folders.items()], "kind string, month string, path string")
        listed.coalesce(1).write.json(f"{self.root}/lists/{version}")
        use_version(self.spark, self.root, version)
        return sorted(months)
