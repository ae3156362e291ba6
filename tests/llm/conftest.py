import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, line string"


@pytest.fixture(scope="session")
def corpus(spark, small):
    """Generated documents with odd rows made up for the test: null, blank and short texts, copies, a long text, clashing column names."""
    rows = [(r.doc_id, r.text, r.lang, r.source, r.n_chars, None, "x") for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    text = rows[3][1]
    odd = [None, "", " \n\t ", "one", "Two words", "12 34 ---  ", text, text + " more", text.upper(), "\x00 a\tb\r\n\n c  d", " ".join(f"w{k % 977}" for k in range(30_000)), "emoji \U0001f600 İstanbul"]
    rows += [(10_000 + k, t, None, None, None, "y", None) for k, t in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def texts(corpus):
    return {r.doc_id: r.text for r in corpus.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.limit(0)
