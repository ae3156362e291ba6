"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before
it kept.  Stages up to the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstar.llm import decontamination, language, line_templates, packing, similar_documents
from pitstar.llm.queries import BYTE_END_ID, BYTE_TOKENIZER, tokenizer_file
from pitstar.llm.stored import broadcast_if_small, stored

#: Texts less like any known language are rejected; prose scores above 0.4.
LEAST_LANGUAGE_SCORE = 0.2


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    return docs.join(broadcast_if_small(stored(ids.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents without letters or in no language that the labelled ones show."""
    guessed = language.predict(docs, language.learn_profiles(docs), "text")
    return guessed.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that recur across documents, except where they come first."""
    return line_templates.drop_boilerplate(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the smallest ``doc_id`` of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return _without(docs, similar_documents.similar_groups(docs, 5, 80).where("doc_id != component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the folder's ``benchmark`` table."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")), "leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into training sequences; one row per piece, with its token ids."""
    return packing.pack(docs, tokenizer_file(BYTE_TOKENIZER), BYTE_END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
