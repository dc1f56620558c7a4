"""The master-table job: rebuild and write the core tables in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplytics.sources.sinks import publish_table

REFRESH_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def refresh_master_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish each table under its name, replacing earlier versions; return row counts.

    Counts are taken from the written files, so they describe exactly what a
    reader of the tables will see.
    """
    counts = [(name, publish_table(df, name).count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, REFRESH_SCHEMA)
