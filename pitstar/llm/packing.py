"""Packs documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows.  A document's full-length
stretches become sequences of their own; its rest goes whole into the open
window that it fills best.  If it fits in none, the fullest window is emitted
and a new one opened.  What is still open at the end is merged: the leftovers
of ``MERGED_PARTITIONS`` partitions are laid end to end and cut into full
sequences, so that at most one of them needs padding.

A null text counts as empty: the document is its end id alone.  Repeated
``doc_id`` values are packed as separate documents.  An empty table gives no
pieces.  Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.llm.stored import stored
from pitstar.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
MERGED_PARTITIONS = 32

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Pieces:
    """Rows of one partition; ids as little-endian unsigned 32-bit integers."""

    def __init__(self, first_sequence: int):
        self.rows: list[tuple] = []
        self.next_sequence = first_sequence

    def emit(self, pieces: list[tuple]) -> None:
        """Writes ``(doc_id, start, ids, doc_tokens)`` pieces as one sequence."""
        at = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.next_sequence, at, ids.astype("<u4").tobytes()))
            at += len(ids)
        self.next_sequence += 1

    def take(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document: where it starts there, its sequence and offset, and its ids."""

    def online(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(tokenizer_path)
        part = TaskContext.get().partitionId()
        out = _Pieces(part << 32)
        windows: list[tuple[int, list[tuple]]] = []  # free tokens, pieces
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(enc.ids(text), enc.width.type(end_id))
                n = len(ids)
                rest = n - n % sequence_tokens
                for k in range(0, rest, sequence_tokens):
                    out.emit([(doc_id, k, ids[k : k + sequence_tokens], n)])
                if rest == n:
                    continue
                need, piece = n - rest, (doc_id, rest, ids[rest:], n)
                fits = [(free, k) for k, (free, _) in enumerate(windows) if free >= need]
                if fits:
                    free, k = min(fits)
                    windows[k] = (free - need, [*windows[k][1], piece])
                    if free == need:
                        out.emit(windows.pop(k)[1])
                    continue
                if len(windows) == open_windows:
                    out.emit(windows.pop(min(range(open_windows), key=lambda k: windows[k][0]))[1])
                windows.append((sequence_tokens - need, [piece]))
            yield out.take().assign(open_in=None)
        for _, pieces in windows:
            out.emit(pieces)
        yield out.take().assign(open_in=part // MERGED_PARTITIONS)

    def merge(key: tuple, left: pd.DataFrame) -> pd.DataFrame:
        out, held, free = _Pieces((1 << 62) + (key[0] << 32)), [], sequence_tokens
        for p in left.sort_values(["sequence_id", "offset"]).itertuples(index=False):
            ids, start = np.frombuffer(p.ids, "<u4"), p.start
            while len(ids):
                held.append((p.doc_id, start, ids[:free], p.doc_tokens))
                start, ids, free = start + len(held[-1][2]), ids[free:], free - len(held[-1][2])
                if not free:
                    out.emit(held)
                    held, free = [], sequence_tokens
        if held:
            out.emit(held)
        return out.take()

    placed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(online, PIECES + ", open_in long"), "packed")
    left = placed.where("open_in is not null").groupBy("open_in").applyInPandas(merge, PIECES)
    return placed.where("open_in is null").drop("open_in").union(left)
