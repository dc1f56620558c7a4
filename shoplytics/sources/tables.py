"""Readers for the shop's input tables.

Tables are Parquet by default, one folder or file per table under a root
path, each read with its declared schema. CSV exports (quoted, optionally
Latin-1) are read as text and cast column by column, so one bad cell becomes a
null instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Read a quoted CSV export with a header row into ``schema``.

    Every column is read as text and converted with ``try_cast``; array columns
    are expected as JSON arrays. Empty cells become nulls.
    Set ``multi_line`` if cells may hold line breaks; each file is then one task.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", encoding)
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


class ShopTables:
    """The shop's input tables under one root folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @property
    def order_lines(self) -> DataFrame:
        return self._get("order_lines")

    @property
    def campaigns(self) -> DataFrame:
        return self._get("campaigns")

    @property
    def campaign_audience(self) -> DataFrame:
        return self._get("campaign_audience")

    @property
    def campaign_products(self) -> DataFrame:
        return self._get("campaign_products")

    @property
    def staff_rules(self) -> DataFrame:
        return self._get("staff_rules")

    @property
    def refunds(self) -> DataFrame:
        return self._get("refunds")

    @property
    def campaign_costs(self) -> DataFrame:
        return self._get("campaign_costs")

    @property
    def price_list(self) -> DataFrame:
        return self._get("price_list")
