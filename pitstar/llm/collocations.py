"""Finds phrases whose words keep company more often than chance allows.

Texts are split at sentence marks and line breaks into pieces, and those at
blanks into words (A-Z in lower case).  Every language is counted by itself.  A
phrase of two or three words that occurs ``LEAST`` times or more is scored by
its weakest cut: ``1,000,000 * a * a / (l * r)``, rounded down, for ``a``
occurrences of the phrase, ``l`` of its first part and ``r`` of the rest.

Every place in a text is a suffix, of which the first three words matter.
Suffixes are routed by their first two words, equal ones of a task together, so
that all that begin alike meet in one task.  There a three-way quicksort deals
pointers to them out word by word: the size of the part that equals the pivot is
a phrase's count, and parts below ``LEAST`` are not sorted any further.  Routes
with too many suffixes are dealt out by the third word as well, and their pairs
counted by sums.

Null texts have no words, and a null language counts as ``und``.  Repeated rows
count each.  An empty table gives an empty result.  Only ``text`` and ``lang``
are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitstar.llm.shingles import mixed
from pitstar.llm.stored import broadcast_if_small, stored

#: Occurrences that make a phrase a candidate.
LEAST = 10
#: A phrase goes if a longer one makes up this percentage of it.
COVERED_PERCENT = 50
#: Words, and distinct words, that a task gathers before it merges equal suffixes.
GATHERED_WORDS, GATHERED_DISTINCT = 2_000_000, 1 << 20
#: Bytes of text per route, and suffixes of one route that a task may hold.
ROUTE_BYTES, ROUTE_SUFFIXES = 1 << 24, 6_000_000

UNKNOWN = "und"
_PIECE_ENDS = b",;:!?\n\v\f\r"
_TO_STOPS = bytes.maketrans(_PIECE_ENDS, b"." * len(_PIECE_ENDS))
ROUTED = "lang string, route int, n long, words binary, first binary, second binary, third binary, times binary, names array<string>, counts array<long>"


class Gathered(dict):
    """Texts of one language as numbers of their words, 0 between pieces."""

    def __init__(self):
        super().__init__({b".": 0})
        self.texts: list[np.ndarray] = []
        self.size = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def add(self, text: bytes) -> None:
        words = (text.lower().translate(_TO_STOPS).replace(b".", b" . ") + b" .").split()
        self.texts.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def suffixes(self) -> tuple[np.ndarray, ...]:
        """Distinct first three words of all suffixes of two words or more, in order, with their counts."""
        one = np.concatenate(self.texts)
        two, three = np.append(one[1:], 0), np.append(one[2:], [0, 0])
        several = (one > 0) & (two > 0)
        size = len(self)
        keys, times = np.unique((one[several] * size + two[several]) * size + three[several], return_counts=True)
        return keys // size // size, keys // size % size, keys % size, times


def word_codes(words: list[bytes]) -> np.ndarray:
    """Spark's ``xxhash64`` of each word."""
    return np.array([xxh64_intdigest(w, 42) for w in words], np.uint64)


def _route_rows(lang: str, gathered: Gathered, routes: int) -> pd.DataFrame:
    names = list(gathered)
    codes = word_codes(names)
    codes[0] = 0
    counts = np.bincount(np.concatenate(gathered.texts), minlength=len(names))
    one, two, three, times = gathered.suffixes()
    route = (mixed(codes[one] ^ mixed(codes[two])) % np.uint64(routes)).astype(np.int64)
    order = np.argsort(route, kind="stable")
    rows = [(lang, None, 0, None, None, None, None, None, [w.decode() for w in names[1:]], counts[1:])]
    for part in np.split(order, np.flatnonzero(np.diff(route[order])) + 1) if len(order) else []:
        used, at = np.unique(np.concatenate([one[part], two[part], three[part]]), return_inverse=True)
        rows.append((lang, route[part[0]], len(part), codes[used].tobytes(), *(a.astype("<u4").tobytes() for a in np.split(at, 3)), times[part].astype("<u4").tobytes(), None, None))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in ROUTED.split(", ")]).astype({"route": "Int32"})


def routed_suffixes(docs: DataFrame, routes: int) -> DataFrame:
    """Merged suffixes by route, and rows without a route that hold counted words."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs: dict[str, Gathered] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                mine = langs.setdefault(lang, Gathered())
                size -= mine.size
                mine.add(text)
                size += mine.size
                if size > GATHERED_WORDS or len(mine) > GATHERED_DISTINCT:
                    for name in langs:
                        yield _route_rows(name, langs[name], routes)
                    langs, size = {}, 0
        for name in langs:
            yield _route_rows(name, langs[name], routes)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(gather, ROUTED)


def frequent_phrases(words: list[np.ndarray], times: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases that begin ``least`` suffixes or more: a suffix with it, its length and count.

    ``words[k]`` holds the k-th word of every suffix, 0 past the end of its piece.
    """
    parts = [(np.arange(len(times)), 0)]
    while parts:
        pointers, depth = parts.pop()
        keys = words[depth][pointers]
        pivot = sorted(keys[:: len(keys) // 9 + 1].tolist())[-(-len(keys) // (len(keys) // 9 + 1)) // 2]
        for part in (pointers[keys < pivot], pointers[keys > pivot]):
            if len(part) and times[part].sum() >= least:
                parts.append((part, depth))
        same = pointers[keys == pivot]
        count = int(times[same].sum())
        if count >= least and pivot:
            if depth:
                yield int(same[0]), depth + 1, count
            if depth + 1 < len(words):
                parts.append((same, depth + 1))


def _suffix_arrays(rows: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    codes = [np.frombuffer(w, "<u8") for w in rows["words"]]
    words = [np.concatenate([c[np.frombuffer(at, "<u4")] for c, at in zip(codes, rows[name])]) for name in ("first", "second", "third")]
    return words, np.concatenate([np.frombuffer(t, "<u4") for t in rows["times"]]).astype(np.int64)


PHRASES = "lang string, one long, two long, three long, a long"


def counted_phrases(routed: DataFrame, least: int, route_suffixes: int) -> DataFrame:
    """``lang, one, two, three, a``: word codes of each phrase (``three`` is 0 for a pair) and its count."""
    routed = routed.where("route is not null").drop("names", "counts")
    loads = routed.groupBy("lang", "route").agg(F.ceil(F.sum("n") / route_suffixes).cast("int").alias("pieces"))
    # Without a hint, the suffixes themselves would be shuffled for this join.
    routed = routed.join(broadcast_if_small(stored(loads, "route-loads")), ["lang", "route"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        words, times = _suffix_arrays(rows)
        found = [f for f in frequent_phrases(words, times, least) if f[1] == 3 or rows["pieces"].iloc[0] == 1]
        at, size, counts = np.array(found, np.int64).reshape(-1, 3).T
        one, two, three = (w[at].view(np.int64) for w in words)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "one": one, "two": two, "three": np.where(size == 3, three, 0), "a": counts})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.iloc[k : k + 1]
                (_, _, third), _ = _suffix_arrays(row)
                piece = mixed(third) % np.uint64(row["pieces"].iloc[0])
                for p in np.unique(piece):
                    part = row.assign(piece=int(p))
                    for name in ("first", "second", "third", "times"):
                        part[name] = [np.frombuffer(row[name].iloc[0], "<u4")[piece == p].tobytes()]
                    yield part

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(len(batch)):
                (one, two, _), times = _suffix_arrays(batch.iloc[k : k + 1])
                # Suffixes of a row are in order, so equal pairs are neighbours.
                starts = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])))
                yield pd.DataFrame({"lang": batch["lang"].iloc[k], "one": one[starts].view(np.int64), "two": two[starts].view(np.int64), "three": 0, "a": np.add.reduceat(times, starts)})

    crowded = routed.where("pieces > 1")
    dealt = crowded.mapInPandas(deal, f"{routed.withColumn('piece', F.lit(0)).schema.simpleString()[7:-1]}")
    whole = routed.where("pieces = 1").withColumn("piece", F.lit(0)).union(dealt)
    summed = crowded.mapInPandas(pairs, PHRASES).groupBy("lang", "one", "two", "three").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    return whole.groupBy("lang", "route", "piece").applyInPandas(count, PHRASES).union(summed)


def _cut_score(a: str, left: str, right: str):
    """Exact for counts up to 10^16."""
    return F.expr(f"(cast({a} as decimal(16,0)) * cast({a} as decimal(16,0)) * 1000000) div (cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)))")


def find_collocations(docs: DataFrame, least: int = LEAST, route_suffixes: int = ROUTE_SUFFIXES) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every candidate that no longer one covers; ``n`` counts the language's words."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routed = stored(routed_suffixes(docs, size // ROUTE_BYTES + 1), "suffixes")
    named = routed.where("route is null").select("lang", F.explode(F.arrays_zip("names", "counts")).alias("w")).groupBy("lang", F.col("w.names").alias("word")).agg(F.sum("w.counts").alias("f"))
    words = stored(named, "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= least).select("lang", F.xxhash64("word").alias("code"), "word", "f")
    phrases = stored(counted_phrases(routed, least, route_suffixes), "phrases")

    def word(place: str) -> DataFrame:
        return words.select("lang", F.col("code").alias(place), F.col("word").alias(f"word_{place}"), F.col("f").alias(f"f_{place}"))

    pairs = phrases.where("three = 0").select("lang", "one", "two", "a")
    triples = phrases.where("three != 0")
    heads = pairs.withColumnRenamed("a", "f_head")
    tails = pairs.select("lang", F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("f_tail"))
    longest = triples.select("lang", "one", "two", "a").union(triples.select("lang", "two", "three", "a")).groupBy("lang", "one", "two").agg(F.max("a").alias("longer"))
    left = pairs.join(longest, ["lang", "one", "two"], "left").where(F.expr(f"longer is null or 100 * longer < {COVERED_PERCENT} * a"))
    two = left.join(word("one"), ["lang", "one"]).join(word("two"), ["lang", "two"]).select(
        "lang", F.concat_ws(" ", "word_one", "word_two").alias("phrase"), "a", F.col("f_one").alias("l"), F.col("f_two").alias("r"), _cut_score("a", "f_one", "f_two").alias("score")
    )
    cuts = F.least(F.struct(_cut_score("a", "f_one", "f_tail").alias("score"), F.lit(1).alias("k"), F.col("f_one").alias("l"), F.col("f_tail").alias("r")), F.struct(_cut_score("a", "f_head", "f_three").alias("score"), F.lit(2).alias("k"), F.col("f_head").alias("l"), F.col("f_three").alias("r")))
    three = triples.join(heads, ["lang", "one", "two"]).join(tails, ["lang", "two", "three"]).join(word("one"), ["lang", "one"]).join(word("two"), ["lang", "two"]).join(word("three"), ["lang", "three"])
    three = three.select("lang", F.concat_ws(" ", "word_one", "word_two", "word_three").alias("phrase"), "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    return two.unionByName(three).join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_collocations(docs: DataFrame, count: int) -> DataFrame:
    """The first ``count`` phrases of every language with their ``rank``: by score, then occurrences, then the phrase itself."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = find_collocations(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
