"""Writers for output tables and scratch locations on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or stage intermediate tables write under this
    folder. It is read from the session (``SparkContext.setCheckpointDir`` or
    the ``spark.checkpoint.dir`` setting); a job never invents its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder is set: configure spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir with a shared path"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's scratch root; return it."""
    root = scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write ``df`` to ``path``, replacing an earlier version of the table.

    CSV output gets a header row; array columns are written as JSON text
    because CSV has no array type.
    """
    writer_df = df
    if fmt == "csv":
        from pyspark.sql import functions as F
        from pyspark.sql import types as T

        writer_df = df.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the current version of the catalog table ``name``; return what was written.

    Each version gets its own folder below ``spark.sql.warehouse.dir``, and the
    table is pointed at it once it is complete. So readers never see half a
    table, a failed run leaves the last version in place, and results read
    earlier stay valid. Columns that are new in this version are added to the
    table. Older versions are kept until their owner removes them.
    """
    spark = df.sparkSession
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}_versions/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        known = spark.table(name).columns
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in known)
        if added:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.read.parquet(path)
