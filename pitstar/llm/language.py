"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams (one to three letters, word
edges included) in order of frequency.  A text is compared with every profile
by the out-of-place distance: how far each of the text's own most frequent
n-grams is from its rank in the profile, with a fixed penalty for a missing
one.  The nearest profile names the language (ties: the first in the alphabet).

A null text, or one without any letter, gets ``und`` and score 0, and so does
every text if there was nothing to learn from.  Repeated rows get equal
answers; extra columns of ``docs`` are kept by ``predict``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Ranks in a profile, and n-grams of a text that are compared with it.
PROFILE_SIZE = 400
#: Training documents per language at most, chosen by a hash of their id.
TRAINING_DOCS = 1000
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of a text, and their counts; code point 0 marks a word's edge."""
    points = np.frombuffer(("\n" + (text or "").lower() + "\n").encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    points = np.where(_is_letter()[points], points, 0)
    points = points[(points > 0) | np.append(True, points[:-1] > 0)]
    if not points.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    two = points[:-1] << 21 | points[1:]
    three = two[:-1] << 21 | points[2:]
    return np.unique(np.concatenate([points[points > 0], two, three[points[1:-1] > 0]]), return_counts=True)


def _top(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if len(codes) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:PROFILE_SIZE]


def learn_profiles(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", per_language: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """Profiles by language from labelled ``docs``; rows without a language are left out.

    At most ``per_language`` documents of each language are read.
    """
    rank = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col))
    chosen = docs.where(F.col(lang_col).isNotNull()).select(id_col, lang_col).withColumn("_rank", rank).where(F.col("_rank") <= per_language)
    sample = docs.select(id_col, "text").join(chosen.select(id_col, F.col(lang_col).alias("lang")).distinct(), id_col)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes, counts = ngrams("\n".join(t for t in texts if t))
                yield pd.DataFrame({"lang": lang, "code": codes, "n": counts})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    best = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))).where(F.col("rank") <= PROFILE_SIZE)
    # PROFILE_SIZE rows per language.
    return {lang: g.sort_values("rank")["code"].to_numpy() for lang, g in best.toPandas().groupby("lang")}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray], text: str | Column = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (1: the profile's own order, 0: nothing in common)."""
    langs = sorted(profiles)
    by_code = [(p[o], o) for p in (profiles[x] for x in langs) for o in [np.argsort(p)]]

    def nearest(value: str | None) -> tuple[str, float]:
        top = _top(*ngrams(value))
        if not len(top) or not langs:
            return UNKNOWN, 0.0
        ranks, away = np.arange(len(top)), []
        for codes, rank in by_code:
            at = np.minimum(np.searchsorted(codes, top), len(codes) - 1)
            away.append(np.where(codes[at] == top, np.abs(rank[at] - ranks), PROFILE_SIZE).sum())
        k = int(np.argmin(away))
        return langs[k], 1 - float(away[k]) / (PROFILE_SIZE * len(top))

    @F.pandas_udf("lang_pred string, lang_score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "lang_score"])

    guessed = docs.withColumn("_guess", guess(text))
    return guessed.select(*docs.columns, "_guess.lang_pred", "_guess.lang_score")
