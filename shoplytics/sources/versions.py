"""Versions of stored data, of which one is in use.

A version is written to folders of its own. An empty file named after it, made
last, puts it into use; making a file either happens or doesn't. So readers
never see half a version, and a writer that stops leaves the last one in use.
Names sort by age. Earlier versions stay for readers that still use them; their
owner may remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    path, fs = _located(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def new_version(number: int) -> str:
    """A fresh name for version ``number``."""
    return f"{number:012d}-{uuid.uuid4().hex}"


def version_number(name: str) -> int:
    return int(name.split("-")[0])


def versions_in_use(spark: SparkSession, root: str) -> list[str]:
    """Names of all versions that were put into use, oldest first; the last one holds."""
    return sorted(names_in(spark, f"{root}/current"))


def use_version(spark: SparkSession, root: str, name: str) -> None:
    path, fs = _located(spark, f"{root}/current/{name}")
    fs.create(path, False).close()
