"""Quality rules with cutoffs that keep a promise about good documents.

Each document gets counts that follow from its text alone. Fixed base rules
reject texts that are too short or repeat themselves too much. Each further
rule rejects a document whose share of something (symbols, repeated lines,
repeated words, capitals) is above a cutoff, and labelled documents decide
where that cutoff may lie in each stratum.

A cutoff is allowed if the exact binomial test rejects, at the needed level,
that the rule turns away more than its part of ``max_false_rejection`` of the
good documents: the chance of seeing so few good ones above the cutoff, if it
did, is at most ``error`` divided by the number of rules and strata
(Bonferroni). Along a rule's cutoffs that chance only rises, so testing them in
order from the most lenient needs no further correction. Of the allowed ones the
one that turns away the most bad documents, less the good ones, is used. A
stratum with too few labels to prove anything has no cutoffs and keeps what the
base rules keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored
from shoplytics.llm.words import SPACES, WORD

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# The cutoffs that may be tried for every rule, from the most lenient; they are fixed before any label is seen.
CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.02, 0.01)
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}


def _with(name: str, value: str, result: str) -> str:
    """SQL for ``result`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _repeated_words(words: str) -> str:
    """SQL for the number of words inside windows that occur twice or more.

    Windows are compared by hash. Only a text that has equal ones sorts them,
    to find their places and how far neighbouring places overlap.
    """
    following = ", ".join(f"get({words}, i + {k})" for k in range(1, WINDOW_WORDS))
    hashes = f"slice(transform({words}, (x, i) -> xxhash64(x, {following})), 1, greatest(size({words}) - {WINDOW_WORDS - 1}, 0))"
    by_hash = "array_sort(transform(hashes, (h, i) -> struct(h, i)))"
    twice = "filter(sorted, (x, k) -> x.h <=> get(sorted, k - 1).h or x.h <=> get(sorted, k + 1).h)"
    covered = f"aggregate(transform(places, (p, k) -> least({WINDOW_WORDS}, coalesce(get(places, k + 1) - p, {WINDOW_WORDS}))), 0L, (a, b) -> a + b)"
    found = _with("sorted", by_hash, _with("places", f"array_sort(transform({twice}, x -> x.i))", covered))
    return _with("hashes", hashes, f"if(size(array_distinct(hashes)) = size(hashes), 0L, {found})")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct ``doc`` next to its counts (longs) and ``base_failed``."""
    texts = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    without = lambda chars: f"length(translate(text, '{chars}', ''))"
    of_words = _with(
        "words", f"regexp_extract_all(text, '{WORD}', 0)", f"struct(bigint(size(words)) AS n, {_repeated_words('words')} AS again)"
    )
    of_lines = _with(
        "lines",
        f"filter(split(text, '\\n'), x -> x rlike '{WORD}')",
        "struct(bigint(size(lines)) AS n, bigint(size(lines) - size(array_distinct(lines))) AS again)",
    )
    counted = texts.select(
        "doc",
        F.expr(of_words).alias("w"),
        F.expr(of_lines).alias("l"),
        F.expr(f"bigint(length(regexp_replace(text, '{SPACES}', '')))").alias("word_chars"),
        F.expr(f"bigint(length(text) - {without(SYMBOLS)})").alias("n_symbols"),
        F.expr(f"bigint(length(text) - {without(CAPITALS)})").alias("n_capitals"),
    )
    named = counted.select(
        "doc",
        F.col("w.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("l.n").alias("n_lines"),
        F.col("l.again").alias("n_dup_lines"),
        F.col("w.again").alias("n_repeat_words"),
        "n_capitals",
    )
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return named.withColumn("base_failed", F.expr(failed))


def _shares() -> Column:
    return F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(share).alias("share")) for name, share in RULES.items()])


def binomial_tail(n: str, k: str, chance: float) -> str:
    """SQL for the chance of at most ``k`` hits in ``n`` draws, each a hit with ``chance``; 1 where ``k`` is not below the mean."""
    p = f"{chance}D"
    step = f"s.term + ln(({n} - j) / (j + 1)) + ln({p} / (1 - {p}))"
    total = f"aggregate(sequence(0L, {k}), named_struct('term', {n} * ln(1 - {p}), 'sum', 0D), (s, j) -> named_struct('term', if(j < {n}, {step}, s.term), 'sum', s.sum + exp(s.term)), s -> s.sum)"
    return f"if({k} >= {n} * {p}, 1D, {total})"


def cutoffs(scored: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """``stratum`` and ``cutoffs`` (a map from rule to share) from labelled documents.

    ``scored`` has ``id``, ``stratum``, ``base_failed`` and the counts; ``labels``
    has ``id`` and ``good``. Only documents that pass the base rules count, as
    the cutoffs apply to no others. Rows without a label don't count.
    """
    labelled = scored.where("not base_failed").join(labels.where("good is not null"), "id")
    steps = F.lit([float(c) for c in sorted(CUTOFFS)])
    by_share = labelled.select("stratum", "good", F.explode(_shares()).alias("of")).select(
        "stratum", "good", "of.rule", F.filter(steps, lambda c: F.col("of.share") > c).alias("over")
    )
    counts = by_share.groupBy("stratum", "rule", "over").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    counts = stored(counts, "labelled-shares")
    tests = max(1, counts.select("stratum", "rule").distinct().count())
    held = counts.withColumn("held", F.sum("good").over(Window.partitionBy("stratum", "rule")))
    tried = (
        held.select("stratum", "rule", "held", "good", "bad", F.explode("over").alias("cutoff"))
        .groupBy("stratum", "rule", "held", "cutoff")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    allowed = tried.where(F.expr(binomial_tail("held", "good", max_false_rejection / len(RULES))) <= error / tests)
    best = allowed.where("bad > good").groupBy("stratum", "rule").agg(F.expr("max_by(cutoff, struct(bad - good, cutoff))").alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judged(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """``scored`` with the boolean ``kept``: no base rule and no cutoff of its stratum turns the document away."""
    limits = limits.select(F.col("stratum").alias("of"), "cutoffs")
    over = F.exists(_shares(), lambda x: F.coalesce(x.share > F.col("cutoffs")[x.rule], F.lit(False)))
    return (
        scored.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~over)
        .drop("of", "cutoffs")
    )


def _scored(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    return measured(docs, text_col).withColumns({"id": F.col(f"doc.`{id_col}`"), "stratum": F.col(f"doc.`{stratum_col}`")})


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    good_col: str = "quality",
) -> DataFrame:
    """``id``, ``stratum``, the counts, ``base_failed`` and ``kept`` of every row of ``docs``.

    A null text counts as empty and fails the base rules. A null stratum is a
    stratum of its own. Labels are 1 for good and 0 for bad; a document with a
    null id has none, and repeated ids share theirs. Without labels only the
    base rules speak. Columns of ``docs`` other than the three named are not read.
    """
    counts = stored(_scored(docs, id_col, text_col, stratum_col).drop("doc"), "quality-counts")
    known = labels.select(F.col(id_col).alias("id"), (F.col(good_col) == 1).alias("good"))
    return judged(counts, cutoffs(counts, known, max_false_rejection, error))


def good_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    good_col: str = "quality",
) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, all columns as they are.

    Texts are counted twice, once to set the cutoffs and once to apply them, so
    that they need not be shuffled.
    """
    rows = _scored(docs, id_col, text_col, stratum_col)
    counts = stored(rows.drop("doc"), "quality-counts")
    known = labels.select(F.col(id_col).alias("id"), (F.col(good_col) == 1).alias("good"))
    return judged(rows, cutoffs(counts, known, max_false_rejection, error)).where("kept").select("doc.*")
