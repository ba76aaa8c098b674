"""Winnowed fingerprints of texts, in Spark's own functions.

Every run of ``RUN`` words is hashed; of each ``WINDOW`` neighbouring hashes
the least is kept, the rightmost of equal ones, with its position.  Two texts
that share ``RUN + WINDOW - 1`` words in a row therefore always share a kept
hash.  A text with fewer words than a run has one hash of all of them; one
without words has an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import let, run_hashes, words_of

RUN = 5
WINDOW = 4
#: Low bits of a kept value that hold its position, counted backwards so that
#: the rightmost of equal hashes is the least.
POSITION_BITS = 24
LAST_POSITION = (1 << POSITION_BITS) - 1
#: Ids in a row whose texts one task brings together.
SPAN_BITS = 10
SPAN = 1 << SPAN_BITS
#: Most spans that one task puts in order.
ONE_TASK = 1_000_000


def fingerprint(text: Column) -> Column:
    """The kept hashes with their positions, as one array of numbers in the
    order of the text.  Positions start again after 16,777,216 words."""
    place = lambda h, at: F.shiftleft(F.shiftright(h, POSITION_BITS), POSITION_BITS) + (
        F.lit(LAST_POSITION) - at % (LAST_POSITION + 1)
    )

    def least(values: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(values) - WINDOW),
            lambda at: F.least(*(F.get(values, at + i) for i in range(WINDOW))),
        )
        return F.when(F.size(values) >= WINDOW, F.array_distinct(windows)).when(
            F.size(values) > 0, F.array(F.array_min(values))
        ).otherwise(values)

    def kept(words: Column) -> Column:
        short = F.when(F.size(words) > 0, F.array(place(F.xxhash64(words), F.lit(0)))).otherwise(
            F.array().cast("array<bigint>")
        )
        return F.when(F.size(words) >= RUN, let(run_hashes(words, RUN, place), least)).otherwise(short)

    return let(words_of(text), kept)


def positions(fingerprint: Column) -> Column:
    """Where the kept runs begin, in words from the start of the text."""
    return F.transform(fingerprint, lambda v: (F.lit(LAST_POSITION) - v.bitwiseAND(F.lit(LAST_POSITION))).cast("int"))


def likeness(one: Column, other: Column) -> Column:
    """The share of kept hashes that two fingerprints have in common, 0 to 1;
    1 for two empty ones."""
    hashes = lambda x: F.transform(x, lambda v: F.shiftright(v, POSITION_BITS))
    pair = F.struct(hashes(one).alias("a"), hashes(other).alias("b"))
    return let(
        pair,
        lambda p: F.coalesce(
            F.try_divide(F.size(F.array_intersect(p["a"], p["b"])), F.size(F.array_union(p["a"], p["b"]))), F.lit(1.0)
        ),
    )


def digest(fingerprint: Column) -> Column:
    """A fingerprint in 32 hexadecimal digits, equal for equal fingerprints."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(i), fingerprint)), 16, "0") for i in (1, 2))))


def _following(spans: DataFrame, width: int, one_task: int) -> DataFrame:
    """Every number ``span`` of a table without repeats and the next greater one
    in it, ``following``; NULL for the greatest.

    ``width`` is the greatest number less the least.  Up to ``one_task`` numbers
    are ordered at once; a wider table is cut into groups of SPAN numbers, of
    which only the groups that occur are put in order, in the same way.
    """
    if width <= one_task:
        return spans.select("span", F.lead("span").over(Window.orderBy("span")).alias("following"))
    grouped = spans.select("span", F.shiftright("span", SPAN_BITS).alias("group"))
    groups = grouped.groupBy("group").agg(F.min("span").alias("least"))
    order = _following(groups.select(F.col("group").alias("span")), (width >> SPAN_BITS) + 1, one_task)
    after = order.join(groups.withColumnRenamed("group", "following"), "following").select(
        F.col("span").alias("group"), F.col("least").alias("in_next_group")
    )
    within = F.lead("span").over(Window.partitionBy("group").orderBy("span"))
    return (
        grouped.withColumn("in_group", within)
        .join(after, "group", "left")
        .select("span", F.coalesce("in_group", "in_next_group").alias("following"))
    )


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", one_task: int = ONE_TASK) -> DataFrame:
    """``id``, ``text``, ``next_text`` and the fingerprints ``own`` and
    ``next`` of both, where the next document has the next smaller id and the
    last one is followed by the first.  ``id_col`` holds whole numbers; rows
    without one have no place in the order, and an empty text as their next.

    Texts are shuffled once, in spans of SPAN ids.  After that only the first
    text of every span moves, to the span before it.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    # Never NULL, so that no join adds a filter of its own and both uses share one shuffle.
    span = F.coalesce(F.shiftright(F.col(id_col).cast("long"), SPAN_BITS), F.lit(0)).alias("span")
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text, span)
    least, greatest = rows.agg(F.min("span"), F.max("span")).first()
    spans = _following(rows.select("span").distinct(), (greatest or 0) - (least or 0), one_task)
    dealt = rows.repartition("span")
    first = F.min(F.struct(F.bitwise_not(F.col("id").cast("long")), "text"))["text"]
    firsts = (
        dealt.groupBy("span")
        .agg(first.alias("first_text"))
        .join(spans, "span")
        .select(F.coalesce("following", F.lit(least)).alias("before"), "first_text")
        .withColumn("first_own", fingerprint(F.col("first_text")))
    )
    order = Window.partitionBy("span").orderBy(F.desc("id"), "text")
    within = dealt.select("*", fingerprint(F.col("text")).alias("own")).select(
        "*", F.lead("text").over(order).alias("later_text"), F.lead("own").over(order).alias("later")
    )
    ordered = within.join(
        firsts, (F.col("span") == F.col("before")) & F.col("later_text").isNull(), "left"
    ).select(
        "id", "text", "own",
        F.coalesce("later_text", "first_text").alias("next_text"), F.coalesce("later", "first_own").alias("next"),
    )
    alone = docs.where(F.col(id_col).isNull()).select(F.col(id_col).alias("id"), text)
    return ordered.unionByName(
        alone.select("*", fingerprint(F.col("text")).alias("own"), F.lit("").alias("next_text"))
        .withColumn("next", fingerprint(F.col("next_text")))
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How a text's fingerprint stands up to an edit of half the text.

    The edited text has its last half replaced by as much of the next
    document's start.  Per row: ``id_col``, ``n_chars``, ``edited_sha256``,
    the digests ``fingerprint`` and ``edited_fingerprint``, and the likeness of
    the text's fingerprint to the edited text's (``near_edited``) and to the
    next document's (``near_next``).  NULL texts count as empty.
    """
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    both = with_next(docs, id_col, text_col).select("id", "text", "own", "next", edited.alias("edited"))
    marked = both.select("*", fingerprint(F.col("edited")).alias("changed"))
    return marked.select(
        F.col("id").alias(id_col),
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        digest(F.col("own")).alias("fingerprint"),
        digest(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
