"""Lines that repeat, exactly or nearly, across a corpus.

Two lines are near if at most ``max_edits`` characters have to be inserted,
deleted or replaced to turn one into the other. Cut into one segment more than
that, a line has at least one segment that no edit touches, and which its near
line holds at almost the same place. So each line is filed under its own
segments and looked up under those substrings of itself that could be a segment
of a near line of the same or a smaller length. Many variants of one line meet
this way without being near, so the join also compares how often each kind of
character occurs. The lines that remain are compared with an edit distance whose
band of diagonals is held in the bits of one number for each count of edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored


def _segment(length: str, k: int, edits: int) -> tuple[str, str]:
    """SQL for the start (from 0) and size of segment ``k`` of a line of ``length`` characters."""
    start = lambda n: f"int({length} * {n} div {edits + 1})"
    return start(k), f"({start(k + 1)} - {start(k)})"


def _filed(edits: int) -> str:
    """SQL array of the keys under which a line ``line`` of ``length`` characters is filed."""
    keys = []
    for k in range(edits + 1):
        start, size = _segment("length", k, edits)
        keys.append(f"xxhash64(length, {k}, substring(line, {start} + 1, {size}))")
    return f"array({', '.join(keys)})"


def _looked_up(edits: int) -> str:
    """SQL array of the keys under which lines near ``line`` that are no longer than it may be filed.

    If the segment before an untouched one took some edits, the untouched one
    moved by as many places at most; the rest of the length difference has to
    come after it. This leaves few places for each segment.
    """
    keys = []
    for less in range(edits + 1):
        for k in range(edits + 1):
            start, size = _segment(f"(length - {less})", k, edits)
            for moved in range(max(-k, less - (edits - k)), min(k, less + (edits - k)) + 1):
                keys.append(f"xxhash64(length - {less}, {k}, substring(line, {start} + 1 + {moved}, {size}))")
    return f"array({', '.join(keys)})"


def within_edits(a: str, b: str, edits: int) -> str:
    """SQL for whether strings ``a`` and ``b`` are at most ``edits`` edits apart.

    Bit ``edits + d`` of the number for ``e`` edits says that, so far, a prefix
    of ``a`` that is ``d`` characters longer than the one of ``b`` can be turned
    into it with ``e`` edits. Each character of ``b`` updates all diagonals at once.
    """
    band = (1 << (2 * edits + 1)) - 1
    start = ", ".join(f"'r{e}', {sum(1 << (edits + d) for d in range(e + 1))}" for e in range(edits + 1))
    same = " | ".join(f"if(get(x, s.j + {d}) = c, {1 << (edits + d)}, 0)" for d in range(-edits, edits + 1))
    step = "s.r0 & m"
    fields = [f"'r0', {step}"]
    for e in range(1, edits + 1):
        step = f"((s.r{e} & m) | s.r{e - 1} | shiftright(s.r{e - 1}, 1) | (shiftleft({step}, 1) & {band}))"
        fields.append(f"'r{e}', {step}")
    moved = f"transform(array({same}), m -> named_struct('j', s.j + 1, {', '.join(fields)}))[0]"
    end = f"shiftright(s.r{edits}, length({a}) - length({b}) + {edits}) & 1 = 1"
    fold = f"aggregate(split({b}, ''), named_struct('j', 0, {start}), (s, c) -> {moved}, s -> {end})"
    return f"(abs(length({a}) - length({b})) <= {edits} and transform(array(split({a}, '')), x -> {fold})[0])"


def _lines(docs: DataFrame) -> DataFrame:
    """``place`` (id and number from 0), ``line``, ``length`` and ``key`` of every line that is not blank."""
    split = docs.select("id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return split.select(F.struct("id", "number").alias("place"), "line", F.length("line").alias("length")).where(
        F.col("line").rlike(r"\S")
    ).withColumn("key", F.xxhash64("line"))


def _profile(line: str) -> str:
    """SQL for how often each kind of character occurs in ``line``, in four bits for each of 16 kinds.

    Characters are of one kind if their codes end in the same hexadecimal digit.
    The codes for 0 to 7 occurrences (then again from 0) form a ring in which
    neighbours differ in one bit. An edit changes two counts by one at most, so
    lines that are ``n`` edits apart differ in no more than ``2 * n`` bits.
    """
    ring = "array(0L, 1L, 3L, 7L, 15L, 14L, 12L, 8L)"
    parts = []
    for kind in range(16):
        others = "".join(f"\\\\x{code:02X}" for code in range(32, 256) if code % 16 == kind)
        parts.append(f"shiftleft(get({ring}, length(regexp_replace({line}, '[^{others}]+', '')) % 8), {4 * kind})")
    return " | ".join(parts)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``key``, ``line``, ``length``, ``first`` place and number of ``times`` of each different line."""
    found = lines.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("times"), F.min("line").alias("line"))
    return stored(found.withColumn("length", F.length("line")), "distinct-lines")


def near_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of keys of different lines at most ``max_edits`` apart, each pair once; ``lines`` are distinct.

    Most lines share no segment with another one. They are set aside first, by
    the smallest and largest key filed under each segment, so that only the rest
    is profiled and paired.
    """

    def under(keys: str, name: str) -> DataFrame:
        return lines.select(F.explode(F.array_distinct(F.expr(keys))).alias("segment"), F.col("key").alias(name))

    filed = under(_filed(max_edits), "a")
    holders = filed.groupBy("segment").agg(F.min("a").alias("least"), F.max("a").alias("most"))
    asked = under(_looked_up(max_edits), "b").join(holders, "segment").where("least <> b or most <> b")
    asked = stored(asked.select("segment", "b"), "line-lookups")
    filed = stored(filed.join(asked.select("segment").distinct(), "segment", "left_semi"), "line-segments")
    involved = asked.select(F.col("b").alias("key")).union(filed.select("a")).distinct()
    texts = lines.join(involved, "key", "left_semi").select("key", "line", "length", F.expr(_profile("line")).alias("profile"))
    texts = stored(texts, "line-texts")
    of = {name: texts.select(*[F.col(c).alias(name if c == "key" else f"{name}_{c}") for c in texts.columns]) for name in "ab"}
    profiled = [rows.join(of[name].drop(f"{name}_line"), name) for rows, name in ((filed, "a"), (asked, "b"))]
    met = profiled[0].join(profiled[1], "segment").where(
        f"(a < b or (a > b and a_length < b_length)) and bit_count(a_profile ^ b_profile) <= {2 * max_edits}"
    )
    met = stored(met.select("a", "b").distinct(), "line-pairs")
    near = F.expr(within_edits("a_line", "b_line", max_edits))
    return met.join(of["a"], "a").join(of["b"], "b").where(near).select("a", "b")


def repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 30) -> DataFrame:
    """``id`` and ``numbers`` (from 0) of the lines of each document that an earlier line already says.

    ``docs`` has ``id`` and ``text``. Documents are in the order of their ids.
    A line goes if the same line stands earlier, or if a near line first stands
    earlier than its own first occurrence. Lines under ``min_chars`` are too
    short for a near line to say the same, so only exact repeats of them go.
    Blank lines stay. Documents without repeated lines have no row.
    """
    lines = _lines(docs)
    first = distinct_lines(lines)
    links = stored(near_lines(first.where(F.col("length") >= min_chars), max_edits), "near-lines")
    of_a, of_b = (first.select(F.col("key").alias(k), F.col("first").alias(f"{k}_first")) for k in "ab")
    later = links.join(of_a, "a").join(of_b, "b").select(F.expr("if(a_first < b_first, b, a)").alias("key")).distinct()
    late = later.withColumn("late", F.lit(True))
    doubtful = first.join(late, "key", "left").where("late or times > 1").select("key", "first", F.coalesce("late", F.lit(False)).alias("late"))
    doubtful = stored(doubtful, "repeated-lines")
    gone = lines.select("key", "place").join(doubtful, "key").where("late or place <> first")
    return gone.groupBy("place.id").agg(F.collect_set("place.number").alias("numbers"))


def without_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 30, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with its text freed of repeated lines, and ``lines_removed``.

    The first document with a line keeps it. A document that repeats others as a
    whole ends with an empty text; its row stays. Null texts stay null. Rows that
    repeat an id count as one document, so they don't take lines from each other;
    a null id comes before all others. A column of the added name is replaced,
    others pass as they are.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gone = repeated_lines(texts, max_edits, min_chars).select(F.col("id").alias("of"), "numbers")
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kept = "transform(array_except(sequence(0, size(x) - 1), numbers), i -> x[i])"
    left = f"transform(array(split(text, '\\n')), x -> array_join({kept}, '\\n'))[0]"
    text = F.expr(f"if(numbers is null, text, {left})")
    columns = [text.alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns if c != "lines_removed"]
    removed = F.expr("bigint(coalesce(size(numbers), 0))").alias("lines_removed")
    return packed.join(gone, F.col("id").eqNullSafe(F.col("of")), "left").select(*columns, removed)
