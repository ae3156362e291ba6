"""Removes stretches of bytes that occur more than once in a corpus.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts at any
other place, in the same document or another.  Strings are judged on the input.

Equal windows are brought together by content: a window belongs to the smallest
hash of the short runs inside it (its anchor), and neighbouring windows with one
anchor travel as one segment.  Segments whose anchor occurs once are left out.
The others are dealt to shards by anchor.  A shard sorts its suffixes in small
parts, each kept as a Burrows-Wheeler transform over blocks of ``BLOCK`` bytes,
and merges the transforms: starting from the parts laid end to end, every round
deals the merged order out by the block in front of each suffix, which sorts it
by one more block.  Where neighbours first differ gives their common prefix, so
after ``WINDOW / BLOCK`` rounds the intervals of equal windows are known, and no
suffix of the merged order was sorted again.

An anchor with more segments than a shard holds is cut again by anchors of longer
runs, up to whole windows; a very common passage so never ends in one task.

Null texts are empty.  Repeated rows count as other places, so they lose all
their windows.  An empty table gives an empty result.  Only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.llm.shingles import mixed
from pitstar.llm.stored import stored

WINDOW = 200
BLOCK = 50
#: Bytes of the runs from which a window's anchor is taken; each further cut halves what is missing to a window.
ANCHOR_RUN = 32
#: Distinct segments in a shard at about most.
SHARD_SEGMENTS = 6_000
#: Suffixes sorted at once before merging.
PART_SUFFIXES = 1 << 18

#: Numbers of 8 bytes that may be sent to every executor.
BROADCAST_NUMBERS = 6_000_000

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_LEFT = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFFFFFF)


def run_codes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code of every run of ``length`` bytes, put together from runs of powers of two."""
    if len(text) < length:
        return np.empty(0, np.uint64)
    power, width, out, done = _BYTES[text], 1, None, 0
    while True:
        if length & width:
            n = len(text) - done - width + 1
            out = power[:n] if out is None else mixed(out[:n] * _LEFT + power[done : done + n])
            done += width
        if 2 * width > length:
            return out
        power = mixed(power[:-width] * _LEFT + power[width:])
        width *= 2


def window_anchors(runs: np.ndarray, count: int) -> np.ndarray:
    """The smallest of every ``count`` neighbouring run codes."""
    width = 1
    while width < count:
        step = min(width, count - width)
        runs = np.minimum(runs[:-step], runs[step:])
        width += step
    return runs


def anchored_segments(text: bytes, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors and first bytes of a text's segments, and every place at which a run with an anchor's code starts, as codes."""
    codes = run_codes(np.frombuffer(text, np.uint8), run)
    if len(text) < WINDOW:
        return codes[:0], np.empty(0, np.int64), codes[:0]
    anchors = window_anchors(codes, WINDOW - run + 1)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    values = anchors[starts]
    marked = np.zeros(1 << 16, bool)
    marked[values >> np.uint64(48)] = True
    near = codes[marked[codes >> np.uint64(48)]]
    return values, starts, near[np.isin(near, values)]


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]), dtype=np.uint64)
    return ranks


def sorted_part(blocks: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order of suffixes by their first ``WINDOW`` bytes, given each one's first block and the bytes left in its segment."""
    ranks, width = blocks, BLOCK
    while True:
        ahead = np.zeros_like(ranks)
        ahead[:-width] = ranks[width:]
        keys = np.where(left >= BLOCK, ranks << np.uint64(32) | np.where(left >= width, ahead, np.uint64(0)), np.uint64(0))
        width *= 2
        if width >= WINDOW:
            return np.argsort(keys)
        ranks = _ranks(keys)


def merged_intervals(transforms: list[np.ndarray]) -> np.ndarray:
    """Merges transforms; gives every suffix, part by part in its order there, the number of its interval of equal windows."""
    symbols = np.concatenate(transforms)
    count = len(symbols)
    part = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    interval = np.zeros(count, np.int64)
    places = np.arange(count, dtype=np.uint64)
    for _ in range(WINDOW // BLOCK):
        merged = np.empty_like(symbols)
        merged[np.argsort(part, kind="stable")] = symbols
        dealt = np.sort(merged << np.uint64(32) | places)
        source = (dealt & _LOW).astype(np.int64)
        first = dealt >> np.uint64(32)
        part, interval = part[source], interval[source]
        # Suffixes without a block are all alike.
        apart = (first[1:] != first[:-1]) | ((interval[1:] != interval[:-1]) & (first[1:] != 0))
        interval = np.append(0, np.cumsum(apart))
    return interval[np.argsort(part, kind="stable")]


def repeated_windows(segments: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that occur more than once: segment, first window and end; a segment stands for ``weights`` copies."""
    sizes = np.array([len(s) + 1 for s in segments])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(segments)), sizes)
    left = ends[owner] - 1 - np.arange(ends[-1])
    codes = run_codes(np.frombuffer(b"\0".join(segments) + bytes(BLOCK), np.uint8), BLOCK)[: ends[-1]]
    # Blocks count from 1; 0 stands for the end of a segment, also in front of its first suffixes.
    blocks = np.where(left >= BLOCK, _ranks(codes) + np.uint64(1), np.uint64(0))
    before = np.append(np.zeros(BLOCK, np.uint64), blocks[:-BLOCK])
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(PART_SUFFIXES, ends[-1], PART_SUFFIXES)), len(segments) - 1))
    orders, start = [], 0
    for end in ends[cuts]:
        orders.append(start + sorted_part(blocks[start:end], left[start:end]))
        start = end
    interval = np.empty(ends[-1], np.int64)
    interval[np.concatenate(orders)] = merged_intervals([before[o] for o in orders])
    whole = left >= WINDOW
    places = np.bincount(interval[whole], weights=weights[owner[whole]], minlength=interval.max() + 1)
    repeated = np.append(whole & (places[interval] > 1), False).astype(np.int8)
    edges = np.diff(repeated, prepend=np.int8(0))
    first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    base = (ends - sizes)[owner[first]]
    return owner[first], first - base, end - base


def with_anchors(items: DataFrame, run: int = ANCHOR_RUN) -> DataFrame:
    """Stored ``items (item long, copies long, doc_id long, text binary)`` with the anchors of their windows."""

    def anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchored_segments(t, run) for t in batch["text"]]
            batch["anchors"] = [f[0].tobytes() for f in found]
            batch["starts"] = [f[1].astype("<u4").tobytes() for f in found]
            batch["places"] = [f[2].view(np.int64) for f in found]
            yield batch

    return stored(items.select("item", "copies", "doc_id", "text").mapInPandas(anchor, "item long, copies long, doc_id long, text binary, anchors binary, starts binary, places array<long>"), "byte-anchors")


def _light(df: DataFrame, column: str) -> DataFrame:
    """Marks a stored table for broadcast if the arrays in ``column`` hold few enough numbers; else joins shuffle."""
    numbers = df.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(df) if numbers <= BROADCAST_NUMBERS else df


def repeated_spans(anchored: DataFrame, shard_segments: int = SHARD_SEGMENTS, run: int = ANCHOR_RUN) -> DataFrame:
    """``item`` and ``spans`` for the items of ``with_anchors``.

    ``spans`` holds the stretches to remove, in order, each as its first byte
    times 2^32 plus its end.  They may overlap.  Items without any are left out.
    """

    places = anchored.select("item", "copies", F.explode("places").alias("anchor"))
    shared = places.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    wanted = stored(places.join(shared, "anchor").groupBy("item").agg(F.collect_set("anchor").alias("shared")), "shared-byte-anchors")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, copies, text, anchors, starts, own in zip(*(batch[c] for c in ("item", "copies", "text", "anchors", "starts", "shared"))):
                anchors, starts = np.frombuffer(anchors, "<i8"), np.frombuffer(starts, "<u4").astype(np.int64)
                stops = np.append(starts[1:] - 1, len(text) - WINDOW) + WINDOW
                mine = np.isin(anchors, own)
                rows += [(a, item, copies, s, text[s:e]) for a, s, e in zip(anchors[mine].tolist(), starts[mine].tolist(), stops[mine].tolist())]
            yield pd.DataFrame(rows, columns=["anchor", "item", "copies", "start", "text"])

    cuts = anchored.drop("places", "doc_id").join(_light(wanted, "shared"), "item").mapInPandas(cut, "anchor long, item long, copies long, start long, text binary")
    segments = stored(cuts.withColumn("segment", F.xxhash64("anchor", "text")), "byte-segments")
    distinct = stored(segments.groupBy("anchor", "segment").agg(F.sum("copies").alias("copies"), F.first("text").alias("text")), "byte-segments")
    hot = distinct.groupBy("anchor").count().where(F.col("count") > shard_segments).select("anchor")
    shards = distinct.count() // shard_segments + 1

    def match(shard: pd.DataFrame) -> pd.DataFrame:
        owner, first, end = repeated_windows(shard["text"].tolist(), shard["copies"].to_numpy())
        return pd.DataFrame({"segment": shard["segment"].to_numpy()[owner], "first": first, "end": end + WINDOW - 1})

    cold = distinct.join(hot, "anchor", "left_anti") if (crowded := run < WINDOW and not hot.isEmpty()) else distinct
    found = cold.withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy("shard").applyInPandas(match, "segment long, first long, end long")
    if crowded:
        run = WINDOW - (WINDOW - run) // 2
        crowd = distinct.join(hot, "anchor").select(F.col("segment").alias("item"), "copies", F.lit(0).cast("long").alias("doc_id"), "text")
        again = repeated_spans(with_anchors(crowd, run), shard_segments, run)
        span = F.explode("spans").alias("span")
        found = found.union(again.select("item", span).select("item", F.shiftright("span", 32), F.col("span").bitwiseAND(0xFFFFFFFF)))
    spans = segments.select("segment", "item", "start").join(found, "segment")
    return spans.groupBy("item").agg(F.sort_array(F.collect_set(F.shiftleft(F.col("start") + F.col("first"), 32) + F.col("start") + F.col("end"))).alias("spans"))


def without_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text, and how many stretches without a gap went."""
    kept, at, removed = [], 0, 0
    for first, end in zip((spans >> 32).tolist(), (spans & 0xFFFFFFFF).tolist()):
        if first > at or not removed:
            kept.append(text[at:first])
            removed += 1
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), removed


def drop_repeated_bytes(docs: DataFrame, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the bytes that stay.

    ``kept`` is binary, since a cut may fall inside a character.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = with_anchors(docs.select(F.monotonically_increasing_id().alias("item"), F.lit(1).cast("long").alias("copies"), F.col("doc_id").cast("long"), text.alias("text")))
    spans = stored(repeated_spans(docs, shard_segments), "byte-spans")

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left = [(t, 0) if s is None else without_spans(t, s) for t, s in zip(batch["text"], batch["spans"])]
            sizes = batch["text"].map(len)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": sizes, "n_removed": sizes - [len(k) for k, _ in left], "n_spans": [n for _, n in left], "kept": [k for k, _ in left]})

    return docs.join(_light(spans, "spans"), "item", "left").select("doc_id", "text", "spans").mapInPandas(drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
