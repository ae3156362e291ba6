"""Drops lines that recur across documents, also where fields in them vary.

Lines are parsed by a tree of fixed depth: the number of words, then the first
``LEADING`` words.  Words with a digit are fields from the start, unless they are
most of the line.  Within a leaf, a word that few lines have at its place is a
field as well.  What is few depends on the template, so each line is tried with
several bounds, each twice the one before, and with all lines of the leaf: "by Anna
in Rome" is found among the posts by Anna as well as among all posts.  At least half of a template's words are
fixed, and so is at least half of those after the leading ones, but for one.

A template found in enough different documents is boilerplate: the document with
the smallest id keeps its lines, all others lose them.  Short lines recur by
chance, so ``MIN_DOCUMENTS`` must hold them; the longer a line, the fewer are
needed, down to two.  Lines of fewer than ``MIN_WORDS`` words have no fields,
digits included, and are compared whole.  Blank lines stay.

A document that had text and loses all of it but blanks is dropped; null and
empty texts stay as they are.  Repeated rows are treated alike.  All columns of
``docs`` are kept; an integer column ``n_chars`` is set anew where the text changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstar.llm.stored import broadcast_if_small, stored

LEADING = 3
MIN_DOCUMENTS = 10
#: So many words more make up for one document less.
WORDS_PER_DOCUMENT = 6
MIN_WORDS = 4

FIELD = "*"


def _lines(docs: DataFrame) -> DataFrame:
    """``_doc``, ``_version`` of its text, ``line_no`` (from 0), ``size`` in words, ``leaf``, ``line`` (a hash) and its ``words`` between single blanks."""
    lines = docs.where("text is not null").select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_version"), F.posexplode(F.split("text", "\n")).alias("line_no", "_line"))
    plain = F.split(F.trim("_line", F.lit(" \t\r\v\f")), r"\s+")
    lines = lines.where(F.col("_line").rlike(r"\S")).select("_doc", "_version", "line_no", plain.alias("plain"), F.col("_line").rlike("[0-9]").alias("numbers"))
    masked = F.transform("plain", lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))
    lines = lines.withColumn("masked", F.when(F.col("numbers") & (F.size("plain") >= MIN_WORDS), masked))
    mostly_fixed = 2 * F.size(F.filter("masked", lambda w: w == FIELD)) <= F.size("plain")
    lines = lines.withColumn("words", F.when(F.col("masked").isNotNull() & mostly_fixed, F.col("masked")).otherwise(F.col("plain")))
    lines = lines.select("_doc", "_version", "line_no", F.size("words").alias("size"), F.slice("words", 1, LEADING).alias("leading"), F.array_join("words", " ").alias("words"))
    return lines.select("_doc", "_version", "line_no", "size", F.xxhash64("size", "leading").alias("leaf"), F.xxhash64("words").alias("line"), "words")


def _needed() -> Column:
    """Documents that make a line of ``size`` words boilerplate."""
    return F.greatest(F.lit(2), MIN_DOCUMENTS - F.floor(F.col("size") / WORDS_PER_DOCUMENT))


def _templates(variants: DataFrame) -> DataFrame:
    """``line``, ``size`` and ``template``, the hash of one of the line's templates, for ``variants`` with ``n`` documents each."""
    # Fields need a leaf with several variants.
    leaves = variants.where(F.col("size") >= MIN_WORDS).groupBy("leaf").agg(F.sum("n").alias("total"), F.count("*").alias("variants")).where("variants > 1")
    hashes = F.transform(F.split("words", " "), lambda w, k: F.when(w != FIELD, F.xxhash64("leaf", k, w)))
    shared = variants.join(leaves, "leaf").where(F.col("total") >= _needed()).select("line", "size", "n", "total", F.filter(hashes, lambda h: h.isNotNull()).alias("fixed"))
    shared = stored(shared, "shared-leaves")
    placed = shared.select("line", "n", "total", F.explode("fixed").alias("word"))
    # Most words of a leaf are in all of its lines and need no second look.
    varying = stored(placed.groupBy("word").agg(F.sum("n").alias("support"), F.first("total").alias("total")).where("support < total").select("word", "support"), "varying-words")
    varied = placed.select("line", "word").join(broadcast_if_small(varying), "word").groupBy("line").agg(F.collect_list(F.struct("support", "word")).alias("varying"))
    # The bounds double from the least number of documents; the last one keeps only what all lines of the leaf share.
    doubled = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.col("total") / _needed())).cast("int")), lambda k: _needed() * F.pow(F.lit(2), k))
    tried = shared.join(varied, "line", "left").withColumn("bound", F.explode(F.array_append(doubled, F.col("total").cast("double"))))
    tried = tried.withColumn("fields", F.coalesce(F.filter("varying", lambda w: w["support"] < F.col("bound")), F.array().cast("array<struct<support:bigint,word:bigint>>")))
    good = (2 * (F.size("fixed") - F.size("fields")) >= F.col("size")) & (F.size("fields") <= F.greatest(F.lit(1), F.floor((F.col("size") - LEADING) / 2)))
    # A template is the set of its fixed words and their places, hashed by exclusive or.
    whole = F.aggregate("fixed", F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))
    template = F.aggregate("fields", whole, lambda a, w: a.bitwiseXOR(w["word"]))
    return tried.where(good).select("line", "size", template.alias("template")).union(variants.select("line", "size", "line")).distinct()


def boilerplate(lines: DataFrame) -> DataFrame:
    """``line`` hashes of recurring templates and ``first_doc``, the document that keeps them."""
    holders = stored(lines.select("leaf", "size", "line", "_doc").distinct(), "holders")
    counted = holders.groupBy("leaf", "size", "line").agg(F.count("*").alias("n"))
    variants = stored(counted.join(lines.groupBy("line").agg(F.first("words").alias("words")), "line"), "variants")
    templates = stored(_templates(variants), "templates")
    held = holders.select("line", "_doc").join(templates, "line").select("template", "size", "_doc").distinct()
    common = held.groupBy("template", "size").agg(F.count("*").alias("documents"), F.min("_doc").alias("kept_by")).where(F.col("documents") >= _needed())
    return templates.select("line", "template").join(common, "template").groupBy("line").agg(F.min("kept_by").alias("first_doc"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``_doc``, ``_version`` and ``line_no`` of every line that an earlier document already holds as boilerplate."""
    # Parsed twice rather than stored: most lines lie in leaves that are left out, and all of them would take up nearly as much room as the texts.
    lines = _lines(docs)
    # A template lies within one leaf, so leaves of too few lines hold none.
    leaves = stored(lines.groupBy("leaf", "size").agg(F.count("*").alias("n")).where(F.col("n") >= _needed()).select("leaf"), "leaves")
    lines = stored(lines.join(broadcast_if_small(leaves), "leaf"), "lines-of-leaves")
    common = stored(boilerplate(lines), "boilerplate")
    return lines.join(broadcast_if_small(common), "line").where(F.col("_doc") > F.col("first_doc")).select("_doc", "_version", "line_no")


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that an earlier document already holds as boilerplate."""
    dropped = stored(recurring_lines(docs).groupBy("_doc", "_version").agg(F.collect_set("line_no").alias("_dropped")), "dropped-lines")
    joined = docs.join(broadcast_if_small(dropped, 200_000), (docs["doc_id"] == dropped["_doc"]) & (F.xxhash64(docs["text"]) == dropped["_version"]), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("_dropped", k)), "\n")
    kept = joined.withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(left)).where(F.col("_dropped").isNull() | F.col("text").rlike(r"\S"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        kept = kept.withColumn("n_chars", F.when(F.col("_dropped").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(dict(docs.dtypes)["n_chars"]))
    return kept.select(*docs.columns)
