"""A compressed token-id store: canonical, length-limited Huffman codes.

``write_token_store`` counts every id of the corpus, derives one code table
from the counts and writes the documents in ascending ``doc_id`` order as
independent blocks.  A store is a folder with two Parquet tables:

* ``codes``: ``id`` and ``bits``, the length of its code.  Canonical codes
  follow from the lengths alone.
* ``blocks``: whole documents of up to about ``BLOCK_TOKENS`` ids (a longer
  document has a block of its own), the code bits, and the bit offset of every
  ``LANE``-th id, from which a reader decodes all lanes of a block side by side.

A null text counts as empty; every document ends with the end id.  Repeated
``doc_id`` values stay separate documents, next to each other.  An empty table
gives a store without blocks.  Extra columns are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitstar.llm.stored import stored
from pitstar.llm.tokens import encoder

BLOCK_TOKENS = 1 << 18
LANE = 256
#: Longest code; decoding tables have 2 to this power entries.
MAX_BITS = 20


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian bytes of the encoder's width) of every document, with the end id."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(tokenizer_path)
        end = np.array([end_id], enc.width).tobytes()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [enc.ids(t).tobytes() + end for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, "doc_id long, ids binary")


def code_lengths(counts: dict[int, int], limit: int = MAX_BITS) -> dict[int, int]:
    """Huffman code length per id, none above ``limit`` (ties by id).

    Counts are flattened until the longest code fits, which costs a fraction
    of a per cent in size at most.
    """
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} ids need codes of more than {limit} bits")
    if len(counts) == 1:
        return dict.fromkeys(counts, 1)
    floor = 1
    while True:
        parent: dict[int, int] = {}
        node = max(counts, default=0) + 1
        nodes = [(max(n, floor), i) for i, n in counts.items()]
        heapq.heapify(nodes)
        while len(nodes) > 1:
            (n, a), (m, b) = heapq.heappop(nodes), heapq.heappop(nodes)
            parent[a] = parent[b] = node
            heapq.heappush(nodes, (n + m, node))
            node += 1
        depth = {node - 1: 0}
        for x in sorted(parent, reverse=True):
            depth[x] = depth[parent[x]] + 1
        lengths = {i: depth[i] for i in counts}
        if not lengths or max(lengths.values()) <= limit:
            return lengths
        floor = max(2 * floor, sum(counts.values()) >> (limit + 4))


class Codebook:
    """Canonical codes from code lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: dict[int, int]):
        ids = np.array(sorted(lengths, key=lambda i: (lengths[i], i)), np.int64)
        bits = np.array([lengths[i] for i in ids.tolist()], np.int64)
        spans = np.left_shift(1, MAX_BITS - bits)
        starts = np.cumsum(spans) - spans
        size = int(ids.max()) + 1 if len(ids) else 0
        self.bits, self.codes = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.bits[ids], self.codes[ids] = bits, starts >> (MAX_BITS - bits)
        self._ids, self._spans = ids, spans
        self._table: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code bits of ``ids`` and the bit offset of every ``LANE``-th one."""
        payload, offsets, at = [], [], 0
        for k in range(0, len(ids), BLOCK_TOKENS):
            part = ids[k : k + BLOCK_TOKENS]
            bits = self.bits[part]
            ends = np.cumsum(bits)
            starts = ends - bits
            words, shift = starts >> 5, 64 - bits - (starts & 31)
            spread = self.codes[part].astype(np.uint64) << shift.astype(np.uint64)
            n = (int(ends[-1]) >> 5) + 2
            # The codes' bits never overlap, so that sums are exact.
            out = np.bincount(words, (spread >> np.uint64(32)).astype(float), n) + np.bincount(words + 1, (spread & np.uint64(0xFFFFFFFF)).astype(float), n)
            payload.append(out.astype(np.uint64).astype(">u4").tobytes())
            offsets.append(at + starts[::LANE])
            at += 32 * n
        return b"".join(payload), np.concatenate(offsets) if offsets else np.empty(0, np.int64)

    def decode(self, payload: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; all lanes advance together by table look-up."""
        if self._table is None:
            self._table = np.repeat(self._ids, self._spans).astype(np.uint32)
        words = np.frombuffer(payload + bytes(8), ">u4").astype(np.uint64)
        out = np.zeros((LANE, len(offsets)), np.uint32)
        at, last = offsets.astype(np.int64), n - LANE * (len(offsets) - 1)
        for k in range(LANE if len(offsets) > 1 else n):
            if k == last:
                at = at[:-1]
            w = at >> 5
            window = (words[w] << np.uint64(32)) | words[w + 1]
            top = (window >> (64 - MAX_BITS - (at & 31)).astype(np.uint64)) & np.uint64((1 << MAX_BITS) - 1)
            got = self._table[top.astype(np.int64)]
            out[k, : len(at)] = got
            at = at + self.bits[got]
        return out.T.reshape(-1)[:n]


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> str:
    """Tokenises ``docs (doc_id, text)`` and writes the store to the new folder ``path``."""
    spark = docs.sparkSession
    width = encoder(tokenizer_path).width
    ids = stored(tokenized(docs, tokenizer_path, end_id), "token-ids")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for x in batch["ids"]:
                seen = np.bincount(np.frombuffer(x, width))
                if len(seen) > len(total):
                    seen[: len(total)] += total
                    total = seen
                else:
                    total[: len(seen)] += seen
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = ids.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per id of the vocabulary, however large the corpus is.
    lengths = code_lengths({r["id"]: r["n"] for r in counts.toLocalIterator()})
    spark.createDataFrame(pd.DataFrame({"id": list(lengths), "bits": list(lengths.values())}, dtype="int64"), "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")
    book = Codebook(lengths)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pd.DataFrame:
            payload, offsets = book.encode(np.concatenate(held))
            return pd.DataFrame({"part": [part], "first_token": [first], "n_tokens": [size], "doc_ids": [np.array(doc_ids, "<i8").tobytes()], "doc_tokens": [np.array([len(x) for x in held], "<i8").tobytes()], "lane_offsets": [offsets.astype("<i8").tobytes()], "code_bits": [payload]})

        for batch in batches:
            for doc_id, x in zip(batch["doc_id"], batch["ids"]):
                doc = np.frombuffer(x, width)
                if held and size + len(doc) > BLOCK_TOKENS:
                    yield block()
                    first, doc_ids, held, size = first + size, [], [], 0
                doc_ids.append(doc_id)
                held.append(doc)
                size += len(doc)
        if held:
            yield block()

    schema = "part long, first_token long, n_tokens long, doc_ids binary, doc_tokens binary, lane_offsets binary, code_bits binary"
    ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(blocks, schema).write.option("compression", "none").parquet(f"{path}/blocks")
    return path


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) per document."""
    book = Codebook({r["id"]: r["bits"] for r in spark.read.parquet(f"{path}/codes").toLocalIterator()})
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written part, so the running sum over all of them is small.
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                ids = book.decode(b.code_bits, np.frombuffer(b.lane_offsets, "<i8"), b.n_tokens).astype("<u4")
                ends = np.cumsum(np.frombuffer(b.doc_tokens, "<i8"))
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({"doc_id": np.frombuffer(b.doc_ids, "<i8"), "start": b.before + b.first_token + starts, "ids": [ids[s:e].tobytes() for s, e in zip(starts, ends)]})

    return blocks.join(F.broadcast(before), "part").mapInPandas(decode, "doc_id long, start long, ids binary")
