"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept and returns those
that go on, with the columns of ``documents``; the last one adds the mix's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import decontamination, lines, mixing, quality, simhash
from shoplytics.llm.storage import stored
from shoplytics.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs learned from ``labels``."""
    return quality.good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document or line already has."""
    return lines.without_repeated_lines(docs).drop("lines_removed")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    first = groups.where("id <=> component_id").select("id").distinct()
    return docs.join(first, docs.doc_id.eqNullSafe(first.id), "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.where("found.n_hit = 0").drop("found")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix: documents repeated so that sources reach their target weights, with the number of the copy."""
    sizes = mixing.document_sizes(docs)
    plan = mixing.mixing_plan(sizes, mixing.alternating_weights(sizes))
    return mixing.repeated(mixing.mix(docs, plan))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again by the next."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
