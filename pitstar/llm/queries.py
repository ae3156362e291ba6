"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, folder)`` and reads whole tables of that folder:
``documents (doc_id, text, lang, ...)``, ``labels (doc_id, toxic)``, ``benchmark
(item_id, text)`` and ``embeddings (vec_id, embedding)``.  Tokenizer files come
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstar.llm import collocations, decontamination, language, line_templates, packing, repeated_bytes, repeated_spans, severity, similar_documents, similar_vectors, token_files, token_links
from pitstar.llm.stored import stored
from pitstar.sources.sinks import fresh_location

WORD_TOKENIZER, WORD_END_ID = "word_bpe_49k.json", 2
BYTE_TOKENIZER, BYTE_END_ID = "byte_bpe_50k.json", 0
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with changed numbers, names or units."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a compressed token store and digests what is read back from it."""
    path = token_files.write_token_store(_table(spark, folder, "documents"), fresh_location(spark, "token-store"), tokenizer_file(WORD_TOKENIZER), WORD_END_ID)
    read = token_files.read_token_store(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, from 0 (clean) to 2 (severe)."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return severity.score(docs, severity.train(docs, _table(spark, folder, "labels"))).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), BYTE_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents.similar_groups(_table(spark, folder, "documents"), 4, 85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without spans that earlier ones hold."""
    left = repeated_spans.drop_repeated_spans(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that recur across documents."""
    return line_templates.drop_boilerplate(_table(spark, folder, "documents"))


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    linked = similar_vectors.linked_vectors(_table(spark, folder, "embeddings"), 0.9)
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without stretches of 200 bytes that occur twice."""
    left = repeated_bytes.drop_repeated_bytes(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations.best_collocations(_table(spark, folder, "documents"), 2000)


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are."""
    aligned = token_links.aligned_tokens(_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned-tokens")
    rated = token_links.rated_links(aligned, stored(token_links.link_counts(aligned), "link-counts"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
