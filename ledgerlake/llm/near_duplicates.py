"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its runs of five words.  Documents with equal sets
are one from the start.  Of the others, each gets a sketch of minwise tokens:
two sketches agree in a token as often as the sets overlap.

Several independent trees then bring similar documents together.  A node is
split by the tokens that its members have at a place drawn for this node,
sometimes at two places, so that two documents of the sought similarity stay
together along one path on average; documents that share only a passage part
ways.  A node that has become small is compared exhaustively: first by
sketches, then what is left on the full sets.  A pair is missed only if all
trees part it.

Links are never listed pair by pair within a group: a node returns, for each
of its members, the smallest member that it is connected with.  A node that
tokens cannot split, because most of its members resemble each other, is dealt
into blocks that all hold the member most like the rest.  That connects most of
a family of near copies.  Every member that is still apart from the largest
connected part of its family is then compared with the whole family, in pairs
of blocks; for a family of texts that are just too different to be linked, this
takes time with the square of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.graphs import connected_components, local_components
from ledgerlake.plans.workspace import new_run_root

RUN = 5
#: Least overlap of two linked documents, if no other is given.
PERCENT = 85
TOKENS = 64
TREES = 8
#: Members of a node that are compared exhaustively.
SMALL_NODE = 1000
DEPTH = 12
#: Share of a node's members from which on a split leaves it whole.
WHOLE = 0.8
#: Chance that the sketches of two documents of just the sought overlap agree
#: in too few tokens for their full sets to be compared, at most.
MISSED_BY_SKETCH = 3e-6
#: Ids that are broadcast to pick documents, at most; more are joined.
BROADCAST_IDS = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xD6E8FEB86659FD93)
_token_factors = np.random.default_rng(11).integers(1, 2**63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX_2
    return x ^ (x >> np.uint64(29))


def run_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of five words, with A-Z in
    lower case; all words are one run if there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    length = min(RUN, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs = _mixed(runs * _MIX + hashes[i : len(runs) + i])
    return np.unique(runs)


def sketch(runs: np.ndarray) -> np.ndarray:
    """TOKENS minwise tokens of a set that isn't empty."""
    return np.array([((runs * f) >> np.uint64(32)).min() for f in _token_factors], np.uint32).view(np.int32)


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and
    ``tokens``; the last two are NULL for an empty set."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, tokens = [], [], []
            for text in batch.column(1):
                runs = run_set(text.as_py())
                sizes.append(len(runs))
                keys.append(
                    np.array([runs.sum(), _mixed(runs).sum()], np.uint64).tobytes() if len(runs) else None
                )
                tokens.append(sketch(runs) if len(runs) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.list_(pa.int32()))],
                names=["id", "n_shingles", "set_key", "tokens"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    return rows.mapInArrow(of_batches, "id long, n_shingles long, set_key binary, tokens array<int>")


# ---------------------------------------------------------------------------
# Trees
# ---------------------------------------------------------------------------


def second_place(percent: int) -> int:
    """Chance in percent that a node is split at a second place, so that a pair
    of this overlap stays together along one path on average."""
    return round(100 * (100 / percent - 1))


def least_equal_tokens(percent: int) -> int:
    """Equal tokens from which on the full sets are compared."""
    share, below = percent / 100, 0.0
    for equal in range(TOKENS):
        below += comb(TOKENS, equal) * share**equal * (1 - share) ** (TOKENS - equal)
        if below > MISSED_BY_SKETCH:
            return equal
    return TOKENS


def _children(node: str, tokens: str, percent: int) -> F.Column:
    """The nodes into which a member with these tokens moves from its node."""
    place = lambda k: F.get(tokens, F.pmod(F.xxhash64(node, F.lit(k)), F.lit(TOKENS)).cast("int"))
    child = lambda k: F.xxhash64(node, F.lit(k), place(k))
    second = F.when(F.pmod(F.xxhash64(node, F.lit(0)), F.lit(100)) < second_place(percent), child(2))
    return F.array_compact(F.array(child(1), second))


def _families(whole: DataFrame) -> DataFrame:
    """``family``, ``id`` and ``n`` (members of the family) for the members of
    nodes that tokens don't split.  Nodes that share members, as those of
    several trees do, are one family."""
    first = whole.groupBy("node").agg(F.min("id").alias("first"))
    same = connected_components(whole.join(first, "node"), "id", "first")
    families = same.select(F.col("component").alias("family"), F.col("node").alias("id"))
    return families.join(families.groupBy("family").agg(F.count("*").alias("n")), "family")


def _blocks(families: DataFrame, documents: DataFrame) -> DataFrame:
    """Members of families in blocks of about half of SMALL_NODE, each with the
    member that agrees most with the family's most frequent tokens."""
    members = families.join(documents, "id")
    seen = members.select("family", F.posexplode("tokens").alias("at", "token")).groupBy("family", "at", "token").count()
    usual = seen.groupBy("family", "at").agg(F.max_by("token", F.struct("count", "token")).alias("token"))
    usual = usual.groupBy("family").agg(F.sort_array(F.collect_list(F.struct("at", "token")))["token"].alias("usual"))
    agreeing = F.size(F.filter(F.zip_with("tokens", "usual", lambda a, b: a == b), lambda same: same))
    centres = members.join(usual, "family").groupBy("family").agg(F.max_by("id", F.struct(agreeing, "id")).alias("centre"))
    placed = families.join(centres, "family").withColumn("blocks", F.ceil(2 * F.col("n") / SMALL_NODE))
    block = lambda at: F.xxhash64("family", at.cast("long"))
    own = placed.where("id != centre").select(block(F.pmod(F.xxhash64("id"), "blocks")).alias("node"), "id")
    shared = placed.where("id = centre").select(
        F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), block)).alias("node"), "id"
    )
    return own.union(shared)


def _rest_of_families(families: DataFrame, components: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs of blocks, as small nodes, in which every member of a family that
    isn't in the family's largest component meets all others.

    ``open`` tells the members outside the largest component.
    """
    known = components.select(F.col("node").alias("id"), "component")
    members = store(
        families.join(known, "id", "left").select("family", "id", F.coalesce("component", "id").alias("component")),
        "families-parts",
    )
    parts = members.groupBy("family", "component").agg(F.count("*").alias("n"))
    blocks = lambda n: F.ceil(2 * n / SMALL_NODE)
    settled = parts.groupBy("family").agg(
        F.max_by("component", F.struct("n", "component")).alias("settled"),
        blocks(F.max("n")).alias("settled_blocks"),
        blocks(F.sum("n") - F.max("n")).alias("open_blocks"),
    )
    placed = members.join(settled.where("open_blocks > 0"), "family").withColumn("open", F.col("component") != F.col("settled"))
    own = lambda count: F.pmod(F.xxhash64("id"), count)
    placed = placed.withColumn(
        "block", F.when(F.col("open"), own("open_blocks")).otherwise(F.col("open_blocks") + own("settled_blocks"))
    )
    last = F.col("open_blocks") - 1 + F.when(F.col("open"), F.col("settled_blocks")).otherwise(0)
    others = F.filter(F.sequence(F.lit(0).cast("long"), last), lambda other: other != F.col("block"))
    pair = lambda other: F.xxhash64("family", F.least("block", other), F.greatest("block", other))
    return placed.select(F.explode(F.transform(others, pair)).alias("node"), "id", "open")


def small_nodes(
    documents: DataFrame, store: Callable[[DataFrame, str], DataFrame], percent: int
) -> tuple[DataFrame, DataFrame | None]:
    """``node`` and ``id`` for the small nodes of all trees that hold more than
    one of ``documents`` (``id`` and ``tokens``), and the families whose nodes
    tokens don't split, if there are any.

    A node stops being split once most of its members would stay together, so
    the rows made for a family don't grow with the depth of the trees.
    """
    roots = F.array(*(F.xxhash64(F.lit(tree), F.get("tokens", F.lit(tree))) for tree in range(TREES)))
    members, found, whole = documents.select(F.explode(roots).alias("node"), "id"), None, None
    for depth in range(DEPTH + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        sized = store(members.join(sizes, "node"), f"depth-{depth}")
        small = sized.where(F.col("n") <= SMALL_NODE).select("node", "id")
        found = small if found is None else found.union(small)
        large = sized.where(F.col("n") > SMALL_NODE)
        if large.isEmpty():
            break
        unsplit = large
        if depth < DEPTH:
            children = F.explode(_children("node", "tokens", percent))
            split = store(large.join(documents, "id").select("node", "n", children.alias("child"), "id"), f"split-{depth}")
            largest = split.groupBy("node", "n", "child").agg(F.count_distinct("id").alias("kept")).where(F.col("kept") >= WHOLE * F.col("n"))
            stays = largest.select("node").distinct()
            unsplit = large.join(stays, "node", "left_semi")
            members = split.join(stays, "node", "left_anti").select(F.col("child").alias("node"), "id").distinct()
        unsplit = unsplit.select("node", "id")
        whole = unsplit if whole is None else whole.union(unsplit)
    if whole is None or whole.isEmpty():
        return found, None
    return found, store(_families(whole), "families")


# ---------------------------------------------------------------------------
# Exhaustive comparison of small groups
# ---------------------------------------------------------------------------


def alike_sketches(tokens: np.ndarray, least_equal: int) -> np.ndarray:
    """Which rows of tokens agree in at least ``least_equal`` of them."""
    if len(tokens) <= 32:
        equal = (tokens[:, None] == tokens[None]).sum(axis=2)
    else:
        equal = np.zeros((len(tokens), len(tokens)), np.uint8)
        for column in tokens.T:
            equal += column[:, None] == column[None, :]
    return equal >= least_equal


def alike_sets(runs: list[bytes], percent: int) -> np.ndarray:
    """Which sets of hashes overlap by at least ``percent`` of their union, exactly."""
    sets = [np.frombuffer(r, np.uint64) for r in runs]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[value] > 1
    owner, value = owner[shared], np.unique(value[shared], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), np.int64)
    step = max(1, 4_000_000 // len(sets))
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, step):
        at = slice(*np.searchsorted(value, [first, first + step]))
        has = np.zeros((len(sets), step), np.float32)
        has[owner[at], value[at] - first] = 1
        both += (has @ has.T).astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _connected_in_groups(
    rows: DataFrame,
    key: str,
    payload: str,
    linked: Callable[[list], np.ndarray],
    name: str,
    name_of: Callable[[np.ndarray], int],
) -> DataFrame:
    """Compares the payloads of the rows of each ``key`` (a small group, each
    with an ``id``).  Returns ``id`` and ``name`` for the members of every
    connected part of two or more, where ``name_of`` gets its sorted ids."""

    def parts(ids: list[int], payloads: list) -> Iterator[tuple[np.ndarray, int]]:
        if len(ids) < 2:
            return
        order = np.argsort(ids)
        label, own = local_components(linked([payloads[i] for i in order])), np.array(ids)[order]
        for first in np.flatnonzero(np.bincount(label) > 1):
            members = own[label == first]
            yield members, name_of(members)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, payloads = None, [], []
        for batch in chain(batches, [None]):
            found = []
            rows_of = zip(*(batch.column(c).to_pylist() for c in (key, "id", payload))) if batch else [(None, 0, None)]
            for group, member, content in rows_of:
                if group != now:
                    found += parts(ids, payloads)
                    now, ids, payloads = group, [], []
                ids.append(member)
                payloads.append(content)
            names = [n for members, n in found for _ in members]
            members = np.concatenate([m for m, _ in found]) if found else []
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.int64()), pa.array(names, pa.int64())], ["id", name])

    grouped = rows.select(key, "id", payload).repartition(key).sortWithinPartitions(key)
    return grouped.mapInArrow(compare, f"id long, {name} long")


def _same_members(ids: np.ndarray) -> int:
    """A number for a group of ids, equal for equal groups."""
    return int(_mixed(_mixed(ids.view(np.uint64)).cumsum()).sum().view(np.int64))


def _full_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``runs`` (the set's hashes) of the documents with these ids."""

    @F.pandas_udf("binary")
    def runs(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: run_set(text).tobytes())

    few = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(few, "id", "left_semi")
    return chosen.select("id", runs("text").alias("runs"))


# ---------------------------------------------------------------------------
# The join
# ---------------------------------------------------------------------------


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT
) -> DataFrame:
    """Per row: ``id_col``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id connected with it by links of at least ``percent`` overlap,
    itself included) and ``kept`` (``id_col = component_id``).

    Documents without words, or with a NULL text, are linked with nothing.
    Ids are whole numbers that tell documents apart; rows without an id come
    back with a NULL ``component_id`` and aren't kept.

    Intermediate tables are stored in the session's shared folder, so a lost
    executor never takes the join back to the texts.
    """
    spark = docs.sparkSession
    folder = new_run_root(spark, "near-duplicates")

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    sketched = store(sketches(docs, id_col, text_col), "sketches")
    some = sketched.where("id IS NOT NULL AND set_key IS NOT NULL")
    classes = store(
        some.groupBy("set_key").agg(F.min(F.struct("id", "tokens")).alias("first")).select("set_key", "first.*"), "classes"
    )
    documents = classes.select("id", "tokens")

    least_equal = least_equal_tokens(percent)

    def links_in(nodes: DataFrame, name: str) -> DataFrame:
        alike = _connected_in_groups(
            nodes.join(documents, "id"),
            "node",
            "tokens",
            lambda tokens: alike_sketches(np.array(tokens), least_equal),
            "part",
            _same_members,
        )
        # Trees find the same small groups again and again; each is compared once.
        groups = store(alike.distinct(), f"{name}-groups")
        if "open" in nodes.columns:  # other groups are connected already
            unsettled = groups.join(nodes.where("open").select("id").distinct(), "id", "left_semi")
            groups = groups.join(unsettled.select("part").distinct(), "part", "left_semi")
        sets = store(_full_sets(docs, groups.select("id").distinct(), id_col, text_col), f"{name}-sets")
        return _connected_in_groups(
            groups.join(sets, "id"), "part", "runs", lambda runs: alike_sets(runs, percent), "linked", lambda ids: int(ids[0])
        )

    nodes, families = small_nodes(documents, store, percent)
    if families is not None:
        nodes = nodes.union(_blocks(families, documents))
    components = connected_components(links_in(nodes, "nodes"), "id", "linked")
    if families is not None:
        rest = store(_rest_of_families(families, components, store), "rest")
        more = links_in(rest, "rest").select("id", "linked")
        components = connected_components(components.toDF("id", "linked").union(more), "id", "linked")
    components = components.withColumnRenamed("node", "id")
    joined = classes.join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return sketched.join(joined, "set_key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias("kept"),
    )
