"""Corpus jobs over a folder of tables: one function of (spark, tables_dir) each.

The operators return texts, spans and lists; these jobs derive counts and
digests from them, one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import decontamination, language, lines, mixing, negatives, passages, prefixes, quality, sharding, simhash, substrings, toxicity
from shoplytics.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, sources weighing 3, 1 and 2 in turn."""
    docs = _table(spark, tables_dir, "documents")
    sizes = mixing.document_sizes(docs)
    plan = mixing.mixing_plan(sizes, mixing.alternating_weights(sizes))
    return mixing.mix(sizes, plan, id_col="id").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates to which it belongs."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and their verdict on each document."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality.quality_verdicts(docs, labels).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of lines that repeat earlier ones, and the size and digest of what is left."""
    left = lines.without_repeated_lines(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "lines_removed", F.length("text").alias("chars_left"), F.sha2("text", 256).alias("left_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and which items these are."""
    docs, benchmark = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.contamination(docs.select("doc_id", "text"), benchmark, window=10)
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold for each id, so that models are judged on documents that they never saw."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a model that learns from two of three folds."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    seen = labels.where(_fold("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), (F.col("toxic") == 1).alias("toxic"))
    model = toxicity.train(docs.select(F.col("doc_id").alias("id"), "text"), seen)
    found = toxicity.scored(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        (_fold("doc_id", 3) == 1).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"),
        "toxicity.spans",
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by a model that learns from three of four folds."""
    docs = _table(spark, tables_dir, "documents")
    seen = docs.where(_fold("doc_id", 4) != 2).select(F.col("doc_id").alias("id"), "text", "lang")
    found = language.predicted(docs.select("doc_id", "text"), language.train(seen))
    return found.select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def shared_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares, perhaps slightly changed, with an earlier one."""
    found = passages.shared_passages(_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "other_id": "other_doc_id"})


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that strings of 200 bytes occurring elsewhere cover, and a digest of the rest."""
    left = substrings.without_repeated_strings(_table(spark, tables_dir, "documents"), length=200)
    size = F.expr("aggregate(removed, 0L, (n, x) -> n + x.end - x.start)")
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 24 shuffled shards of equal row counts, with its size and checksum."""
    docs = _table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffled_shards(sizes, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every 50th vector: three rows of other labels for each of its five best positives."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0, positives=5, negatives=3, low=50, high=95)


def shared_prefix_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of common conversation beginnings, with a digest of the conversations that end at each node."""
    blocks = prefixes.conversation_blocks(turns, conversations)
    tree = prefixes.prefix_tree(blocks)
    ends = prefixes.digests_of_endings(prefixes.ending_conversations(blocks))
    return tree.join(ends, ["x", "y"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
