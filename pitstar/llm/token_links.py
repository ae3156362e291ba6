"""Links the tokens of two tokenizers over the same text.

Each tokenizer gives an incidence matrix of tokens and bytes, kept as compressed
sparse rows.  Its product with the other one's transpose, row by row, counts the
bytes that two tokens share: their overlap links.  Offsets at which tokens of both
end cut a text into groups, and the product of the token-group matrices links
all tokens of a group.

Neither tokenizer joins a visible character to a blank after it, so a text falls
into parts that are aligned by themselves, each distinct one once per worker.

A text is read with one space in front.  Null and empty texts, and those that a
tokenizer does not give back byte for byte, have no tokens.  Strings of special
tokens are ordinary text.  Repeated rows count each.  An empty table gives an
empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitstar.llm.stored import broadcast_if_small
from pitstar.llm.tokens import ODD_BLANKS, encoder

#: Parts kept per Python worker, about 130 MB, and their ids from the first tokenizer alone.
KNOWN_PARTS, KNOWN_IDS = 350_000, 100_000
#: Parts that stay when the others make room: those met first, most of which are common.
LASTING_PARTS = 100_000

_BEFORE_BLANK = re.compile(r"(?<=\S)(?=[ \n])")

#: Which tokens of two tokenizers are linked: those that share a byte, that share a group, or that end together.
OVERLAP, GROUP, END = "overlap", "group", "end"


class SparseRows:
    """A matrix of zeros and ones as compressed sparse rows."""

    def __init__(self, pointers: np.ndarray, columns: np.ndarray, width: int):
        self.pointers, self.columns, self.width = pointers, columns, width

    @classmethod
    def from_entries(cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> SparseRows:
        order = np.argsort(rows, kind="stable")
        return cls(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=shape[0]))]), columns[order], shape[1])

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.pointers) - 1), np.diff(self.pointers))

    def transposed(self) -> SparseRows:
        return SparseRows.from_entries(self.columns, self.rows(), (self.width, len(self.pointers) - 1))

    def times(self, other: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries of the product as row, column and value: each row adds up the rows of ``other`` that its entries name."""
        sizes = np.diff(other.pointers)[self.columns]
        first = np.cumsum(sizes) - sizes
        taken = np.arange(sizes.sum()) + np.repeat(other.pointers[self.columns] - first, sizes)
        cells, values = np.unique(np.repeat(self.rows(), sizes) * other.width + other.columns[taken], return_counts=True)
        return cells // other.width, cells % other.width, values


def _tiles(ends: np.ndarray) -> SparseRows:
    """Tokens and their bytes, given the end of each token of a text."""
    return SparseRows(np.append(0, ends), np.arange(ends[-1] if len(ends) else 0), int(ends[-1]) if len(ends) else 0)


def linked_tokens(a_ends: np.ndarray, b_ends: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked tokens, given the byte offsets at which the tokens of two tokenizers end."""
    if kind == GROUP:
        cuts = np.intersect1d(a_ends, b_ends)
        shape = (len(a_ends), len(cuts))
        groups_a = SparseRows.from_entries(np.arange(len(a_ends)), np.searchsorted(cuts, a_ends), shape)
        groups_b = SparseRows.from_entries(np.arange(len(b_ends)), np.searchsorted(cuts, b_ends), (len(b_ends), len(cuts)))
        return groups_a.times(groups_b.transposed())[:2]
    a, b, _ = _tiles(a_ends).times(_tiles(b_ends).transposed())
    together = a_ends[a] == b_ends[b] if kind == END else slice(None)
    return a[together], b[together]


class Aligner(dict):
    """Maps a part of a text to its groups as text, its linked ids and its numbers of tokens; to None if it is not given back."""

    def __init__(self, a_file: str, b_file: str, kind: str):
        super().__init__()
        self._kind = kind
        self._a = encoder(a_file)
        self._b = SentencePieceProcessor(model_file=b_file)
        letters = {letter: byte for byte, letter in _byte_letters().items()}
        vocabulary = sorted(self._a.vocabulary().items(), key=lambda entry: entry[1])
        self._a_bytes = [bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode() for token, _ in vocabulary]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in table]) for table in (self._a_bytes, self._b_bytes))
        # An id inside a group, at the end of its side, and at the end of a part.
        count_a, count_b = len(self._a_bytes), len(self._b_bytes)
        # Numbers of tokens, shared by the parts that have as many.
        self._sizes: dict[bytes, bytes] = {}
        self._written = [f"{i}{mark}" for mark in ",|" for i in range(count_a)] + [f"{i}{mark}" for mark in ",;\n" for i in range(count_b)]

    def _b_ids(self, parts: list[str]) -> list[list[int]]:
        """The second tokenizer puts a space in front itself; before a line break that space is a token, which is dropped."""
        found = self._b.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
        return [ids if p[0] == " " else ids[1:] for p, ids in zip(parts, found)]

    def learn(self, parts: list[str]) -> None:
        width = self._a.width
        good, kept = [], []
        for part, a, b in zip(parts, map(self._a.__getitem__, parts), self._b_ids(parts)):
            data = part.encode()
            if b"".join(map(self._b_bytes.__getitem__, b)) == data == b"".join(map(self._a_bytes.__getitem__, memoryview(a).cast(width.char))):
                good.append(part)
                kept.append((a, b))
            else:
                self[part] = None
        if not good:
            return
        a = np.frombuffer(b"".join([k[0] for k in kept]), width).astype(np.int64)
        b = np.fromiter(chain.from_iterable([k[1] for k in kept]), np.int64)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        of_a, of_b = linked_tokens(a_ends, b_ends, self._kind)
        links = (a[of_a] << 32 | b[of_b]).astype("<i8").tobytes()
        sizes = np.array([(len(x) // width.itemsize, len(y)) for x, y in kept])
        a_stops, b_stops = np.cumsum(sizes, axis=0).T
        stops = np.searchsorted(of_a, a_stops).tolist()
        # Writes the tokens of a group in order, those of the first tokenizer before the others.
        cuts = np.intersect1d(a_ends, b_ends)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        last = np.zeros(len(b), bool)
        last[b_stops - 1] = True
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + len(self._a_bytes) * (a_ends == cuts[a_group])
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + 2 * len(self._a_bytes) + len(self._b_bytes) * ((b_ends == cuts[b_group]) + 0 + last)
        texts = "".join(map(self._written.__getitem__, order.tolist())).split("\n")
        start, packed = 0, sizes.astype("<u4").tobytes()
        for k, (part, text, stop) in enumerate(zip(good, texts, stops)):
            size = packed[8 * k : 8 * k + 8]
            self[part] = (text, links[8 * start : 8 * stop], self._sizes.setdefault(size, size))
            start = stop

    def parts(self, text: str | None) -> list[str]:
        if not text:
            return []
        if text[0].isspace() or text[-1].isspace() or any(map(text.__contains__, ODD_BLANKS)):
            return _BEFORE_BLANK.split(" " + text)
        return (" " + text.replace("\n", "\0\n").replace(" ", "\0 ")).split("\0")

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int, int]]:
        """Groups as text, linked ids, and the numbers of tokens, for each text."""
        if len(self) > KNOWN_PARTS:
            for part in list(islice(self, LASTING_PARTS, None)):
                del self[part]
        if len(self._a) > KNOWN_IDS:
            self._a.clear()
        parts = [self.parts(t) for t in texts]
        self.learn(list({p for own in parts for p in own if p not in self}))
        out = []
        for text, own in zip(texts, parts):
            found = [self[p] for p in own]
            if None in found:
                # Parts that are not given back may still add up to the whole.
                self.learn([" " + text])
                found = [f for f in [self.pop(" " + text)] if f]
            if found:
                groups, links, sizes = zip(*found)
                out.append((";".join(groups), b"".join(links), *np.frombuffer(b"".join(sizes), "<u4").reshape(-1, 2).sum(axis=0).tolist()))
            else:
                out.append(("", b"", 0, 0))
        return out


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else the next free one from U+0100 on."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_aligners: dict[tuple[str, str, str], Aligner] = {}


def aligned_tokens(docs: DataFrame, a_file: str, b_file: str, kind: str = END) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` of every document.

    ``groups`` is written as ``a1,a2|b1;a3|b2,b3``: ids of a byte-level tokenizer
    (``a_file``) and of a sentencepiece model (``b_file``).  ``links`` holds linked
    ids as ``a * 2^32 + b``, one for every pair of occurrences.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligners.get((a_file, b_file, kind)) or _aligners.setdefault((a_file, b_file, kind), Aligner(a_file, b_file, kind))
        for batch in batches:
            for start in range(0, len(batch), 250):
                some = batch[start : start + 250]
                groups, links, n_a, n_b = zip(*aligner.align(some["text"].tolist()))
                yield pd.DataFrame({"doc_id": some["doc_id"], "n_a": n_a, "n_b": n_b, "n_groups": [g.count("|") for g in groups], "groups": groups, "links": [np.frombuffer(x, "<i8") for x in links]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(align, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: how often two ids are linked in all documents, and whether no other id is linked to the second one more often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links, counts = np.unique(np.concatenate([*batch["links"], np.empty(0, np.int64)]), return_counts=True)
            yield pd.DataFrame({"link": links, "n": counts})

    counts = aligned.select("links").mapInPandas(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    second = F.col("link").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("highest"))
    return counts.join(highest, second == F.col("b")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def rated_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The columns of ``aligned`` but for ``links``, with ``n_links``, ``n_best`` and ``count_sum``.

    Both tables must be stored ones.  Counts that are few enough go to every
    executor; more are joined by a shuffle, each document's equal links as one row.
    """
    rest = [c for c in aligned.columns if c != "links"]
    aligned = aligned.withColumn("item", F.monotonically_increasing_id())
    links = aligned.select("item", F.explode("links").alias("link"))
    small = broadcast_if_small(counts)
    if small is counts:
        links = links.groupBy("item", "link").agg(F.count(F.lit(1)).alias("times"))
    else:
        links = links.withColumn("times", F.lit(1))
    rated = links.join(small, "link").groupBy("item").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.drop("links").join(rated, "item", "left").select(*rest, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")])
