"""Links all pairs of vectors whose cosine is at least a threshold, exactly.

On the unit sphere a cosine threshold is a distance.  Vectors are dealt to
tiles by their nearest pivot, and each tile is a cover tree: nested levels of
nodes whose radius halves from level to level.  Tiles, then nodes, are traversed
in pairs; a pair whose centres are farther apart than both covering radii and
the threshold distance allow is dropped with everything below it.  What remains
is compared in double precision.

A tile pair returns a count and one local group per vector, not the pairs, so a
large group of near copies stays small.  Equal vectors count as one point with a
weight.  Vectors that are null, zero, or hold null or non-finite components link
with nothing, and vectors of different lengths never link.  An empty table gives
an empty result.  Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.llm.shingles import mixed
from pitstar.llm.stored import components, stored

#: Vectors of a tile at about most; memory of a task grows with its square.
TILE = 4096
#: Covering radii of the levels below a tile's root.
RADII = (0.5, 0.25, 0.125)
#: Pairs whose vectors are compared at once.
CHUNK = 50_000
_SLACK = 1e-6


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


def cover_tree(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Order of the unit vectors ``x``, and the first rows and covering radii of each level's nodes.

    In that order every node is a stretch of rows that begins with its centre.
    """
    order, firsts, radii = np.arange(len(x)), [np.array([0])], []
    for radius in RADII:
        new_order, starts = [], []
        for rows in np.split(order, firsts[-1][1:]):
            while len(rows):
                near = _distances(x[rows], x[rows[:1]])[:, 0] <= radius
                near[0] = True
                starts.append(sum(map(len, new_order[-1:])) + (starts[-1] if starts else 0))
                new_order.append(rows[near])
                rows = rows[~near]
        order = np.concatenate(new_order)
        firsts.append(np.array(starts))
    for first in firsts[1:]:
        away = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", x[order], x[order[np.repeat(first, np.diff(np.append(first, len(x))))]]), 0))
        radii.append(np.maximum.reduceat(away, first))
    return order, firsts[1:], radii


def _expand(pairs: tuple[np.ndarray, np.ndarray], a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of children of each pair, in chunks; ``a`` and ``b`` hold the first child and the number of children by node."""
    na, nb = a[1][pairs[0]], b[1][pairs[1]]
    ends = np.cumsum(na * nb)
    for start in range(0, int(ends[-1]) if len(ends) else 0, CHUNK):
        k = np.arange(start, min(start + CHUNK, int(ends[-1])))
        owner = np.searchsorted(ends, k, "right")
        k = k - (ends[owner] - na[owner] * nb[owner])
        yield a[0][pairs[0][owner]] + k // nb[owner], b[0][pairs[1][owner]] + k % nb[owner]


def linked_rows(x: np.ndarray, x_tree: tuple, y: np.ndarray, y_tree: tuple, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` (each in its tree's order) with at least that cosine."""
    reach = np.sqrt(2 - 2 * cosine) + _SLACK
    (xf, xr), (yf, yr) = x_tree, y_tree
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for k in range(0, len(xf[0]), 512):
        i, j = np.nonzero(_distances(x[xf[0][k : k + 512]], y[yf[0]]) <= xr[0][k : k + 512, None] + yr[0] + reach)
        found.append((i + k, j))
    pairs = tuple(map(np.concatenate, zip(*found)))
    for level in range(1, len(xf) + 1):
        last = level == len(xf)
        down = []
        for f, n in ((xf, len(x)), (yf, len(y))):
            below = np.arange(n) if last else f[level]
            first = np.searchsorted(below, f[level - 1])
            down.append((first, np.diff(np.append(first, len(below)))))
        kept = []
        for i, j in _expand(pairs, *down):
            p, q = (i, j) if last else (xf[level][i], yf[level][j])
            dot = np.einsum("ij,ij->i", x[p], y[q])
            good = dot >= cosine if last else np.sqrt(np.maximum(2 - 2 * dot, 0)) <= xr[level][i] + yr[level][j] + reach
            kept.append((i[good], j[good]))
        pairs = tuple(map(np.concatenate, zip(*kept))) if kept else (np.empty(0, int), np.empty(0, int))
    return pairs


def _local_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest row that each of ``n`` rows reaches over the edges."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _unpacked(pair: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Points, weights, unit vectors and tree of one tile of a pair."""
    firsts, radii = ([np.frombuffer(level, kind) for level in pair[f"{name}_{side}"]] for name, kind in (("firsts", "<i8"), ("radii", "<f8")))
    return np.frombuffer(pair[f"points_{side}"], "<i8"), np.frombuffer(pair[f"weights_{side}"], "<i8"), np.frombuffer(pair[f"rows_{side}"]).reshape(-1, pair["size_a"]), (firsts, radii)


def _tile_pairs(tiles: DataFrame, reach: float) -> DataFrame:
    """Every two stored tiles, a tile and itself too, that may hold vectors within ``reach``.

    Each task reads its tiles from where they are stored: a shuffle would write each
    tile once for every tile that it meets.
    """
    first, second = (tiles.select(*[F.col(c).alias(f"{c}_{side}") for c in tiles.columns]) for side in "ab")
    apart = F.sqrt(F.aggregate(F.zip_with("centre_a", "centre_b", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d))
    near = (F.col("tile_a") <= F.col("tile_b")) & (F.col("size_a") == F.col("size_b")) & (apart <= F.col("radius_a") + F.col("radius_b") + F.lit(float(reach)))
    return first.hint("shuffle_replicate_nl").join(second, near).drop("centre_a", "centre_b", "radius_a", "radius_b", "size_b")


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``n_links`` (other vectors linked directly) and ``component_id`` (smallest id reachable by links)."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = stored(rows.withColumn("point", F.when(usable, F.xxhash64("v"))), "vectors")
    points = stored(rows.where("point is not null").groupBy("point").agg(F.count("*").alias("weight"), F.min("id").alias("first_id"), F.min_by("v", "id").alias("v")).withColumn("size", F.size("v")), "vector-points")

    # One pivot per tile's worth of vectors; each stands for thousands of rows.
    n_pivots = max(1, points.count() // TILE)
    chosen = [np.array(r["v"]) for r in points.orderBy(F.xxhash64("point")).limit(n_pivots).select("v").collect()]
    pivots: dict[int, list[np.ndarray]] = {}
    for v in chosen:
        pivots.setdefault(len(v), []).append(v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()))

    def unit(v: pd.Series) -> np.ndarray:
        x = np.stack(v.to_numpy())
        x = x / np.abs(x).max(1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                near = np.argmax(unit(part["v"]) @ np.stack(pivots[size]).T, 1) if size in pivots else 0
                yield part.assign(pivot=near)

    dealt = stored(points.mapInPandas(deal, "point long, weight long, first_id long, v array<double>, size long, pivot long"), "dealt")
    cells = dealt.groupBy("size", "pivot").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiled = dealt.join(F.broadcast(cells), ["size", "pivot"]).withColumn("part", F.pmod(F.xxhash64("point", F.lit(1)), "parts"))

    def build(tile: pd.DataFrame) -> pd.DataFrame:
        x = unit(tile["v"])
        order, firsts, radii = cover_tree(x)
        x, p = x[order], tile["point"].to_numpy()[order]
        name = int(mixed(np.array([p.min()]).view(np.uint64))[0] >> np.uint64(1))
        return pd.DataFrame({"tile": [name], "size": [x.shape[1]], "centre": [x[0]], "radius": [_distances(x, x[:1]).max()], "points": [p.tobytes()], "weights": [tile["weight"].to_numpy()[order].tobytes()], "rows": [x.tobytes()], "firsts": [[f.astype("<i8").tobytes() for f in firsts]], "radii": [[r.tobytes() for r in radii]]})

    blob = "tile long, size long, centre array<double>, radius double, points binary, weights binary, rows binary, firsts array<binary>, radii array<binary>"
    tiles = stored(tiled.groupBy("size", "pivot", "part").applyInPandas(build, blob), "tiles")
    reach = np.sqrt(2 - 2 * cosine) + _SLACK

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.to_dict("records"):
                (p, pw, x, xt), (q, qw, y, yt) = (_unpacked(pair, side) for side in "ab")
                i, j = linked_rows(x, xt, y, yt, cosine)
                if pair["tile_a"] == pair["tile_b"]:
                    i, j = i[i < j], j[i < j]
                    ids, ends, weight = p, j, pw
                else:
                    ids, ends, weight = np.concatenate([p, q]), j + len(p), np.concatenate([pw, qw])
                links = np.bincount(i, weight[ends], len(ids)) + np.bincount(ends, weight[i], len(ids))
                some = links > 0
                yield pd.DataFrame({"point": ids, "links": links.astype(np.int64), "root": ids[_local_groups(i, ends, len(ids))]})[some]

    linked = stored(_tile_pairs(tiles, reach).mapInPandas(compare, "point long, links long, root long"), "vector-links")
    grouped = stored(components(linked.select(F.col("point").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "point"), "vector-groups")
    at = points.select("point", "weight", "first_id").join(linked.groupBy("point").agg(F.sum("links").alias("links")), "point", "left").join(grouped, "point", "left").withColumn("grouped", F.coalesce("component_id", "point")).drop("component_id")
    smallest = at.groupBy("grouped").agg(F.min("first_id").alias("component_id"))
    named = at.join(smallest, "grouped").select("point", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    return rows.select("id", "point").join(named, "point", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
