"""Mixing sources to target weights.

Each source gets a target number of words from its weight. Its repetition rate
is the target over the source's size. Every document is taken floor(rate) times
and once more with the remaining fraction as probability, decided by a hash of
its id: a Bernoulli draw that comes out the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored
from shoplytics.llm.words import word_count

SEEDS = 32
PLAN_COLUMNS = ("source_size", "target", "copies")


def _draw(seed: str) -> str:
    """SQL for a uniform number in [0, 1) that follows from the id and a seed."""
    return f"(shiftrightunsigned(xxhash64(cast(id as string), {seed}), 11) / 9007199254740992D)"


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id``, ``source`` and ``size`` (words of the text; 0 for null) of every row, written down for repeated use."""
    size = F.expr(word_count("text")).alias("size")
    named = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    return stored(named.select("id", "source", size), "document-sizes")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_rate: float) -> DataFrame:
    """Target size of every source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source`` and
    ``weight``; both have one row per source. The targets sum to ``share``
    times all sizes and follow the weights, but none exceeds ``max_rate`` times
    its source. What a source can't take goes to the others by weight: a common
    level times the weight, found by going through the sources in the order in
    which they fill up. Sources without a positive weight get 0.
    """
    limit = F.col("source_size") * max_rate
    rows = sizes.join(weights, sizes.source.eqNullSafe(weights.source), "left").select(
        sizes.source, "source_size", limit.alias("limit"), F.greatest(F.lit(0.0), F.coalesce("weight", F.lit(0.0))).alias("weight")
    )
    order = Window.orderBy(F.expr("if(weight > 0, limit / weight, double('infinity'))"), "source")
    filled = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    unfilled = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = rows.withColumns({"filled": filled, "unfilled": unfilled, "total": F.sum("source_size").over(everything)})
    levels = levels.withColumn("level", F.expr(f"if(unfilled > 0, (total * {share} - filled) / unfilled, 0D)"))
    level = F.max(F.when(F.expr("limit > weight * level"), F.col("level"))).over(everything)
    target = F.when(F.col("weight") > 0, F.least("limit", F.coalesce(F.col("weight") * level, "limit"))).otherwise(0.0)
    return levels.select("source", "source_size", target.alias("target"))


def mixing_plan(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_rate: float = 2.0) -> DataFrame:
    """How to mix each source: ``source``, ``source_size``, ``target``, ``rate``, ``seed``.

    ``sizes`` has one row per document: ``id``, ``source``, ``size``. A few very
    long documents can pull a source far from its target, so each source uses
    that seed, of ``SEEDS``, whose draws bring it nearest.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, share, max_rate).withColumn(
        "rate", F.expr("if(source_size > 0, target / source_size, 0D)")
    )
    targets = stored(targets, "source-targets")
    drawn = [F.expr(f"sum(if({_draw(str(k))} < rate - floor(rate), size, 0))") for k in range(SEEDS)]
    extra = (
        sizes.join(targets.select(F.col("source").alias("of"), "rate"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source")
        .agg(F.array(*drawn).alias("drawn"))
        .select(F.col("source").alias("of"), F.posexplode("drawn").alias("seed", "drawn"))
    )
    miss = F.expr("struct(abs(floor(rate) * source_size + drawn - target), seed)")
    seeds = (
        extra.join(targets, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(F.min(miss).getField("seed").alias("seed"))
    )
    return targets.join(seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Every row of ``docs`` with ``source_size``, ``target`` and ``copies``, the number of times to take it.

    Null sources form a source of their own; rows that repeat an id share its
    draw; a null id is drawn like any other value. Documents of a source that
    the plan lacks get 0 copies. Columns of ``docs`` under the three added names
    are replaced; any other column passes as it is.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    rules = plan.select(F.col("source").alias("of"), "source_size", "target", "rate", "seed")
    copies = F.expr(f"int(coalesce(floor(rate) + if({_draw('seed')} < rate - floor(rate), 1, 0), 0))")
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in PLAN_COLUMNS]
    return packed.join(rules, F.col("source").eqNullSafe(F.col("of")), "left").select(
        *kept, "source_size", "target", copies.alias("copies")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row as often as its ``copies`` says, numbered from 1 in ``copy``."""
    kept = [c for c in mixed.columns if c not in (*PLAN_COLUMNS, "copy")]
    return mixed.where("copies > 0").select(*[F.col(f"`{c}`") for c in kept], F.explode(F.expr("sequence(1, copies)")).alias("copy"))


def alternating_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """A weight for each source: those of ``cycle`` in turn, over sources by code point with null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(w) for w in cycle])
    return sizes.select("source").distinct().select("source", F.get(turns, (F.row_number().over(order) - 1) % len(cycle)).alias("weight"))
