"""Removes spans of words that an earlier document already holds.

A word goes if it lies in a window of ``WINDOW`` consecutive words that also
starts in a document with a smaller id.  Windows are judged on the input.

The corpus is cut into shards by content: a window belongs to the smallest hash
of the short word runs inside it (its anchor), so equal windows meet in one
shard wherever they occur, and a stretch of windows with one anchor travels as
one segment.  Anchors that a single document has are left out, as nothing
repeats there.  Each shard holds its distinct segments in an FM-index: the
Burrows-Wheeler transform of their words as a wavelet matrix of packed bits.
Backward search finds every window's matches, and their earliest document.

Null texts have no words.  Texts shorter than a window lose nothing.  Repeated
rows (equal id and text) don't count as earlier documents.  An empty table gives
an empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.llm.shingles import run_hashes, word_hashes
from pitstar.llm.stored import broadcast_if_small, stored

WINDOW = 13
#: Words of the runs from which a window's anchor is taken.
ANCHOR_WORDS = 4
#: Bytes that tell words apart in an index; with four, a template line with many numbers holds two that look the same.
CODE_BYTES = 6
#: Segments in a shard's index at about most.
SHARD_SEGMENTS = 20_000
#: Anchors of repeated text (8 bytes each) that may be sent to every executor.
BROADCAST_ANCHORS = 8_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII blanks."""
    return (text or "").encode("utf-8", "replace").split()


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window of a text, given its word hashes."""
    if len(words) < WINDOW:
        return np.empty(0, np.uint64)
    least, width, wanted = run_hashes(words, ANCHOR_WORDS), 1, WINDOW - ANCHOR_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def packed_codes(words: np.ndarray) -> bytes:
    """The upper ``CODE_BYTES`` bytes of each word hash."""
    return np.ascontiguousarray(words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, -CODE_BYTES:]).tobytes()


def unpacked_codes(data: bytes) -> np.ndarray:
    codes = np.zeros((len(data) // CODE_BYTES, 8), np.uint8)
    codes[:, :CODE_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, CODE_BYTES)
    return codes.view("<u8").ravel()


class FMIndex:
    """Full-text index of a sequence of symbols from 0 to ``symbols`` - 1."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        rank = text.astype(np.int64)
        length = 1
        while length < depth:  # sorts suffixes by their first ``depth`` symbols at least
            ahead = np.zeros_like(rank)
            ahead[:-length] = rank[length:] + 1
            _, rank = np.unique(rank * (len(text) + symbols + 1) + ahead, return_inverse=True)
            length *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self._levels = []
        last = text[self.suffixes - 1].astype(np.int64)
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (last >> bit) & 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, np.int64)).astype(np.uint8), bitorder="little").view("<u8")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(ones) - int(ones.sum())
            self._levels.append((bit, packed, counts, zeros))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        # First place of each symbol in the order of the last level.
        self._starts = np.zeros(symbols, np.int64)
        seen, first = np.unique(last, return_index=True)
        self._starts[seen] = first

    def _rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        for bit, packed, counts, zeros in self._levels:
            word = ends >> 6
            ones = counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)))
            ends = np.where((symbols >> bit) & 1, zeros + ones, ends - ones)
        return ends - self._starts[symbols]

    def search(self, patterns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of many patterns at once; ``patterns[k]`` holds the k-th symbol of each."""
        lo, hi = self.before[patterns[-1]], self.before[patterns[-1] + 1]
        for symbols in patterns[-2::-1]:
            lo, hi = self.before[symbols] + self._rank(symbols, lo), self.before[symbols] + self._rank(symbols, hi)
        return lo, hi


def earliest_documents(segments: list[np.ndarray], first_docs: np.ndarray) -> list[np.ndarray]:
    """For each window of each segment, the smallest first document of all segments that hold it."""
    sizes = np.array([len(s) for s in segments])
    values, codes = np.unique(np.concatenate(segments), return_inverse=True)
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], np.int64)  # symbol 0 ends a segment
    owner = np.repeat(np.arange(len(segments)), sizes + 1)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = codes + 1
    index = FMIndex(text, len(values) + 1, WINDOW)
    starts = np.concatenate([np.arange(e - n - 1, e - WINDOW) for e, n in zip(ends, sizes)])
    lo, hi = index.search([text[starts + k] for k in range(WINDOW)])
    # Intervals of patterns of one length are equal or apart.
    places, at = np.unique(lo, return_inverse=True)
    stops = np.zeros(len(places), np.int64)
    stops[at] = hi
    docs = np.append(first_docs[owner[index.suffixes]], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(docs, np.column_stack([places, stops]).ravel())[::2]
    return np.split(least[at], np.cumsum(sizes - WINDOW + 1)[:-1])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, its repeated stretches of words as ``(first, end)``; documents without any are left out."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "anchors": [np.unique(window_anchors(word_hashes(words_of(t)))).view(np.int64) for t in batch["text"]]})

    anchored = stored(docs.mapInPandas(anchors, "doc_id long, anchors array<long>"), "anchors").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = anchored.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("anchor")
    by_doc = stored(anchored.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")
    total = by_doc.agg(F.sum(F.size("anchors"))).first()[0] or 0
    chosen = docs.join(F.broadcast(by_doc) if total <= BROADCAST_ANCHORS else by_doc, "doc_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["anchors"]):
                words = word_hashes(words_of(text))
                anchor = window_anchors(words)
                starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                stops = np.append(starts[1:], len(anchor))
                for k in np.flatnonzero(np.isin(anchor[starts].view(np.int64), own)):
                    rows.append((anchor[starts[k]].view(np.int64), doc_id, starts[k], packed_codes(words[starts[k] : stops[k] + WINDOW - 1])))
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "words"])

    segments = stored(chosen.mapInPandas(cut, "anchor long, doc_id long, start long, words binary").withColumn("segment", F.xxhash64("anchor", "words")), "segments")
    shards = segments.count() // SHARD_SEGMENTS + 1
    distinct = segments.groupBy("anchor", "segment").agg(F.min("doc_id").alias("first_doc"), F.first("words").alias("words")).withColumn("shard", F.pmod("anchor", F.lit(shards)))

    def match(shard: pd.DataFrame) -> pd.DataFrame:
        found = earliest_documents([unpacked_codes(w) for w in shard["words"]], shard["first_doc"].to_numpy())
        return pd.DataFrame({"segment": shard["segment"], "least": [f.min() for f in found], "earliest": [f.astype("<i8").tobytes() for f in found]})

    matched = distinct.groupBy("shard").applyInPandas(match, "segment long, least long, earliest binary")

    def covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, start, earliest in zip(batch["doc_id"], batch["start"], batch["earliest"]):
                hit = np.flatnonzero(np.frombuffer(earliest, "<i8") < doc_id)
                # Windows less than a window apart cover one stretch.
                for part in np.split(hit, np.flatnonzero(np.diff(hit) > WINDOW) + 1) if len(hit) else []:
                    rows.append((doc_id, start + part[0], start + part[-1] + WINDOW))
            yield pd.DataFrame(rows, columns=["doc_id", "first", "end"])

    spans = segments.select("segment", "doc_id", "start").join(matched, "segment").where("least < doc_id").select("doc_id", "start", "earliest").mapInPandas(covered, "doc_id long, first long, end long")
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans"))


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words that stay, joined by one space."""
    spans = stored(repeated_spans(docs), "spans")

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, repeated in zip(batch["doc_id"], batch["text"], batch["spans"]):
                words = words_of(text)
                kept, at = [], 0
                for first, end in [] if repeated is None else [(s["first"], s["end"]) for s in repeated]:
                    kept += words[at : max(first, at)]
                    at = max(end, at)
                kept += words[at:]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(spans), "doc_id", "left").select("doc_id", "text", "spans").mapInPandas(drop, "doc_id long, n_words long, n_removed long, kept string")
