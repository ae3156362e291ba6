"""Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

Every set is a point: shingles are hashed into ``GROUPS`` groups and counted per
group.  Two sets share at most the sum of the smaller counts over all groups,
which bounds points and, with the largest counts of a node, whole nodes of an
R-tree.  Only pairs that no bound excludes are verified on the sets themselves.

What brings pairs together on a cluster is exact as well.  Sets of similar size
cut their hash range into more blocks than linked sets can differ in, so linked
sets agree in a whole block.  Sets with an equal block form a leaf.  A passage
that many documents share does not fill a leaf, as the rest of its block differs.
A leaf's sets are first compared with one of them; the tree then searches only
pairs that are not connected yet.  Of those it first verifies the likeliest that
would connect all, then whatever still lies between two groups.  So a group of
near copies costs a few comparisons each, and no link between groups is lost.

Equal sets count as one point.  Null texts and texts without words have an empty
set and link with nothing.  Repeated rows are linked like copies.  An empty
table gives an empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstar.llm.shingles import mixed, shingle_set
from pitstar.llm.stored import broadcast_if_small, components, stored

GROUPS = 256
NODE = 64
#: Members of a leaf in each of the two parts that one task searches, at about most.
LEAF_PART = 4096
#: Texts that a task turns into sets at a time; a batch has up to ten times as many.
TEXTS = 1000
#: Largest set of a size class over its smallest.
CLASS_RATIO = 1.5


def _few_at_a_time(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in pieces of ``TEXTS`` rows, as sets and leaf keys take up several times the memory of their texts."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch[start : start + TEXTS]


def _class_bounds(largest: int) -> list[int]:
    """First sizes of the size classes up to ``largest``, and of one beyond."""
    bounds = [1, 7]
    while bounds[-1] <= largest:
        bounds.append(int(bounds[-1] * CLASS_RATIO) + 1)
    return [*bounds, int(bounds[-1] * CLASS_RATIO) + 1]


def leaf_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the leaves of a set: two sets similar enough share at least one."""
    n = len(shingles)
    if not n:
        return np.empty(0, np.uint64)
    bounds = _class_bounds(n)
    own = int(np.searchsorted(bounds, n, "right")) - 1
    keys = []
    for k in (own, own + 1):
        if k > own and n * 100 < percent * bounds[k]:
            continue  # no partner can be that large
        most = bounds[k + 1] - 1 if k + 1 < len(bounds) else int(bounds[k] * CLASS_RATIO)
        differing = int(2 * most * (100 - percent) / (100 + percent))
        blocks = 1 if not differing else int(1.1 * differing) + 4
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        salt = np.uint64(k << 40)
        keys.append(mixed(np.add.reduceat(mixed(shingles), starts) + mixed(block[starts] + salt)))
        # Only if every filled block may differ; a partner differs in less than the set's own size allows.
        if len(starts) <= min(differing, n * (100 - percent) // percent):
            keys.append(mixed(np.array([salt + np.uint64(1 << 39)], np.uint64)))  # equal blocks may all be empty ones
    return np.concatenate(keys)


def needed_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Least number of common shingles of two sets with that sum of sizes."""
    return -(-sizes * percent // (100 + percent))


def tree_pairs(counts: np.ndarray, sizes: np.ndarray, joined: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows that the counts don't exclude and that aren't in one component yet (``joined``), and the overlap they allow."""
    order = np.lexsort((*counts.T[:4], sizes))
    counts, sizes, joined = counts[order], sizes[order], joined[order]
    cuts = np.arange(0, len(sizes), NODE)
    most, least = np.maximum.reduceat(counts, cuts), np.minimum.reduceat(sizes, cuts)
    one = [len(set(joined[c : c + NODE].tolist())) == 1 for c in cuts]
    left, right, overlap = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0, int)]
    for i, a in enumerate(cuts):
        near = np.flatnonzero(np.minimum(most[i], most[i:]).sum(1, dtype=np.int64) >= needed_overlap(least[i] + least[i:], percent)) + i
        for j in near:
            b = cuts[j]
            if one[i] and one[j] and joined[a] == joined[b]:
                continue
            x, y = counts[a : a + NODE, None], counts[None, b : b + NODE]
            common = np.minimum(x, y).sum(2, dtype=np.int64)
            good = (common >= needed_overlap(sizes[a : a + NODE, None] + sizes[None, b : b + NODE], percent)) & (joined[a : a + NODE, None] != joined[None, b : b + NODE])
            p, q = np.nonzero(np.triu(good, 1) if i == j else good)
            left.append(order[a + p])
            right.append(order[b + q])
            overlap.append(common[p, q])
    return np.concatenate(left), np.concatenate(right), np.concatenate(overlap)


def connecting(p: np.ndarray, q: np.ndarray, likeness: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Positions of the likeliest pairs that connect all components which any pair connects."""
    above = {c: c for c in joined.tolist()}

    def top(c: int) -> int:
        while above[c] != c:
            above[c] = c = above[above[c]]
        return c

    chosen = []
    order = np.argsort(-likeness, kind="stable")
    for k, a, b in zip(order.tolist(), joined[p[order]].tolist(), joined[q[order]].tolist()):
        a, b = top(a), top(b)
        if a != b:
            above[a] = b
            chosen.append(k)
    return np.array(chosen, int)


def _verified(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of points whose sets are similar enough."""
    pairs = stored(pairs.distinct(), "candidates")
    wanted = stored(pairs.select(F.col("a").alias("point")).union(pairs.select("b")).distinct(), "wanted")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_a_time(batches):
            yield pd.DataFrame({"point": batch["point"], "shingles": [shingle_set(t, length).tobytes() for t in batch["text"]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("point"), "text").join(broadcast_if_small(wanted), "point")
    full = stored(texts.mapInPandas(sets, "point long, shingles binary"), "shingle-sets")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[good, ["a", "b"]]

    both = pairs.join(full.select(F.col("point").alias("a"), F.col("shingles").alias("x")), "a").join(full.select(F.col("point").alias("b"), F.col("shingles").alias("y")), "b")
    return stored(both.select("a", "b", "x", "y").mapInPandas(verify, "a long, b long"), "links")


def _tasks() -> Column:
    """Numbers of the tasks that a leaf's member goes to, by the counts of parts ``mains`` and ``others``; any two members meet unless both are in ``main``."""
    zero, mains, others = F.lit(0).cast("long"), F.col("mains"), F.col("others")
    own = F.pmod(F.xxhash64("point"), F.when(F.col("joined") == F.col("main"), mains).otherwise(others))
    with_main = F.transform(F.sequence(zero, mains - 1), lambda m: m * others + own)
    among_others = F.transform(F.filter(F.sequence(zero, others - 1), lambda k: k != own), lambda k: (mains + F.least(k, own)) * others + F.greatest(k, own))
    return F.when(F.col("joined") == F.col("main"), F.transform(F.sequence(zero, others - 1), lambda k: own * others + k)).otherwise(F.concat(with_main, among_others))


def _searched(members: DataFrame, joined: DataFrame, shown: DataFrame, percent: int, likeliest: bool) -> DataFrame:
    """Pairs ``(a, b)`` within leaves that the counts allow and that lie in two components.

    With ``likeliest`` only those that would connect all; ``more`` tells whether their leaf has others.
    """
    placed = members.join(joined, "point", "left").select("leaf", "point", F.coalesce("component_id", "point").alias("joined"))
    known = placed.groupBy("leaf", "joined").agg(F.count("*").alias("n"))
    leaves = known.groupBy("leaf").agg(F.max(F.struct("n", "joined")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    leaves = leaves.select("leaf", F.col("main.joined").alias("main"), F.ceil(F.col("main.n") / LEAF_PART).alias("mains"), F.ceil((F.col("n") - F.col("main.n")) / LEAF_PART).alias("others"))
    # A large leaf is searched by pairs of parts: each part of its largest component with each part of the rest, and those of the rest with each other.
    rows = placed.join(leaves, "leaf").withColumn("part", F.explode(_tasks())).join(shown.select("point", "n_shingles", "counts"), "point")

    def search(leaf: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(leaf["counts"]), "<u4").reshape(-1, GROUPS)
        sizes, groups, ids = (leaf[c].to_numpy() for c in ("n_shingles", "joined", "point"))
        p, q, overlap = tree_pairs(counts, sizes, groups, percent)
        found = len(p)
        if likeliest:
            chosen = connecting(p, q, overlap / (sizes[p] + sizes[q] - overlap), groups)
            p, q = p[chosen], q[chosen]
        return pd.DataFrame({"leaf": leaf["leaf"].iloc[0], "a": np.minimum(ids[p], ids[q]), "b": np.maximum(ids[p], ids[q]), "more": len(p) < found})

    return rows.select("leaf", "part", "point", "joined", "n_shingles", "counts").groupBy("leaf", "part").applyInPandas(search, "leaf long, a long, b long, more boolean")


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_a_time(batches):
            sets = [shingle_set(t, length) for t in batch["text"]]
            spots = [np.bincount((s >> np.uint64(20)) % np.uint64(GROUPS), minlength=GROUPS).astype("<u4").tobytes() for s in sets]
            contents = [int(np.bitwise_xor.reduce(mixed(s + np.uint64(len(s))))) - (1 << 63) for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "content": contents, "counts": spots, "leaves": [leaf_keys(s, percent).astype(np.int64) for s in sets]})

    described = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(describe, "doc_id long, n_shingles long, content long, counts binary, leaves array<long>"), "described")
    filled = described.where("n_shingles > 0")
    # A point is a distinct set, named by the first document that has it.
    points = stored(filled.groupBy("content").agg(F.min("doc_id").alias("point")), "points")
    # Copies stay out of the leaves.  They are named by two numbers each, so that the leaves, which are most of the data, needn't be shuffled to leave them out.
    copies = stored(filled.select("doc_id", "content").join(points, "content").where("doc_id != point").select("doc_id", "content"), "copies")
    shown = filled.join(broadcast_if_small(copies), ["doc_id", "content"], "left_anti").withColumnRenamed("doc_id", "point")
    # Dealt out once, for the pivots and for the join with them.  A document is in a leaf once and in about as many leaves as it has shingles, so one leaf is a small share of the rows.
    keyed = shown.select(F.explode("leaves").alias("leaf"), "point", "n_shingles").repartition("leaf")
    # Grouped minima and a join, unlike a window, don't hold a whole leaf in memory.
    pivots = keyed.groupBy("leaf").agg(F.min("point").alias("pivot"), F.min_by("n_shingles", "point").alias("pivot_size"), F.max("point").alias("other")).where("pivot != other")
    members = stored(keyed.join(pivots.drop("other"), "leaf"), "leaves")
    alike = members.where((F.col("point") != F.col("pivot")) & (100 * F.least("n_shingles", "pivot_size") >= percent * F.greatest("n_shingles", "pivot_size")))
    links = _verified(alike.select(F.col("pivot").alias("a"), F.col("point").alias("b")), docs, length, percent)
    joined = stored(components(links).withColumnRenamed("id", "point"), "joined")

    # Leaves with the same members are searched once; those of two were compared above.
    alike_leaves = members.groupBy("leaf").agg(F.sum(F.xxhash64("point").cast("decimal(38,0)")).alias("all"), F.count("*").alias("n")).where("n > 2")
    members = stored(members.join(alike_leaves.groupBy("all", "n").agg(F.min("leaf").alias("leaf")), "leaf").select("leaf", "point"), "searched-leaves")
    likely = stored(_searched(members, joined, shown, percent, True), "likely")
    links = links.union(_verified(likely.select("a", "b"), docs, length, percent))
    joined = stored(components(links).withColumnRenamed("id", "point"), "joined")
    members = members.join(likely.where("more").select("leaf").distinct(), "leaf", "left_semi")
    rest = _verified(_searched(members, joined, shown, percent, False).select("a", "b"), docs, length, percent)
    grouped = stored(components(links.union(rest)).withColumnRenamed("id", "point"), "groups")
    named = points.join(grouped, "point", "left").select("content", F.coalesce("component_id", "point").alias("component_id"))
    full = described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content"))
    return full.join(named, "content", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
