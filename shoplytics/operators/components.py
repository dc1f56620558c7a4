"""Connected components of entities linked through shared keys.

Entities (for example emails) are linked when they share a key (a normalised
email, a billing name and street). Instead of joining entities pairwise
within each key, which emits all pairs of a hot key, the graph is kept
bipartite (entity - key) and labels are propagated in rounds: each key takes
the smallest label of its members, each entity the smallest label of its
keys, then every label jumps to its own label's label. Each round is two
partial aggregations and two joins, and a key shared by a third of all
entities is just one large group of a partial aggregate. Labels of keys are
dealt out anew before they are joined, as Spark splits a large key only where
both sides are shuffled for the join. Labels of entities are
checkpointed every round, so the lineage stays one round long and a lost
executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.sinks import ensure_checkpoint_dir


def connected_components(
    memberships: DataFrame, entity: str = "entity", key: str = "key"
) -> DataFrame:
    """Component of each entity, labelled by its smallest member.

    ``memberships``: (entity, key) rows; an entity without keys should carry
    a key of its own (for example its own value) so that it appears.
    Returns ``entity`` and ``component`` (the smallest entity of its component).
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    edges = memberships.select(F.col(entity).alias("e"), F.col(key).alias("k")).distinct().checkpoint()
    # first round folded into the start: every entity starts at the smallest member of its keys
    key_min = edges.groupBy("k").agg(F.min("e").alias("kl"))
    labels = edges.join(key_min.hint("rebalance"), "k").groupBy("e").agg(F.min("kl").alias("label")).checkpoint()
    while True:
        key_min = edges.join(labels, "e").groupBy("k").agg(F.min("label").alias("kl"))
        proposed = (
            edges.join(key_min.hint("rebalance"), "k")
            .groupBy("e")
            .agg(F.min("kl").alias("kl"))
            .join(labels, "e")
            .select("e", F.least("label", "kl").alias("label"))
        )
        # pointer jumping: adopt the label of the current label
        jumped = (
            proposed.alias("p")
            .join(proposed.alias("q"), F.col("p.label") == F.col("q.e"), "left")
            .select(
                F.col("p.e").alias("e"),
                F.least(F.col("p.label"), F.coalesce(F.col("q.label"), F.col("p.label"))).alias("label"),
            )
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "e").where("label <> old").limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("e").alias(entity), F.col("label").alias("component"))
