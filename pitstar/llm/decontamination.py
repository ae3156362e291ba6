"""Finds benchmark questions in documents, also where their numbers, names or units were changed.

Texts are reduced to templates: every number, every unit after a number and
every run of up to four capitalised words becomes a typed slot, whatever stands
before it.  Items are also tried with the first word of each sentence in lower
case.  Windows of ``WINDOW`` template words are hash-joined.  A document is
reported for an item if windows at nearby alignments, which added or missing words
shift, together cover at least ``COVERAGE`` of the item and the slots in them are
consistent: each original value always became the same value.

Scripts without blanks between words (Chinese, Japanese, Thai, Lao, Khmer, Burmese) are
read character by character.

Null and empty texts and items match nothing.  An item shorter than a window is
one window of its own length, if it has at least ``SHORTEST`` words and three
template words; the words that open its sentences must stay, unless they are names
elsewhere in it.  Repeated
rows are reported once per pair of ids.  Empty tables give an empty result.
Only ``doc_id``, ``item_id`` and ``text`` are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstar.llm.stored import broadcast_if_small, stored

WINDOW = 8
SHORTEST = 4
COVERAGE = 0.5

#: Units of measure that count as a slot after a number.
UNITS = "mm|cm|km|m|mg|kg|g|ml|l|s|min|h|kmh|mph|miles?|met(?:er|re)s?|inch(?:es)?|feet|foot|(?:kilo)?grams?|pounds?|lb|oz|lit(?:er|re)s?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?"

#: A character of a script that puts no blanks between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Blanks and punctuation of these scripts.
_WIDE_MARKS = r"[\u3000-\u3004\u3008-\u3020\uff01-\uff0f\uff1a-\uff20]"

_NAME = r"\p{Lu}\p{L}+"
#: A run of up to four capitalised words (its first and last are groups) or a number; longer runs are headings or shouted text.
_SLOTS = rf"(?=\p{{Lu}})(?<!\p{{L}})(?<!\p{{Lu}}\p{{L}}{{1,30}}\s)({_NAME})(?:(?:\s{_NAME}){{0,2}}\s({_NAME}))?(?!\p{{L}}|\s{_NAME})|(\p{{N}}+(?:[.,:/]\p{{N}}+)*)"


def spaced(text: Column) -> Column:
    """``text`` with blanks around each character of a script that has none between words."""
    apart = F.regexp_replace(F.regexp_replace(text, _WIDE_MARKS, " "), _UNSPACED, " $0 ")
    return F.when(text.rlike(_UNSPACED), apart).otherwise(text)


def with_words(df: DataFrame) -> DataFrame:
    """``df`` with ``words``, the lower-case words of ``text`` between ASCII blanks and punctuation; numbers, units and names start with control character 1, 2 or 3, and 1 ends the first word of a name."""
    text = spaced(F.col("text"))
    marked = df.withColumn("_marked", F.regexp_replace(text, _SLOTS, " \x03$1\x01$2$3 "))
    # Most texts hold no number and skip the patterns for them.
    numbers = F.col("_marked")
    for pattern, put in (
        (r"(?<=\p{N})[.,:/](?=\p{N})", ""),
        (r"\x03\x01(?=\p{N})", "\x01"),
        (rf"(\x01\p{{N}}+ +)({UNITS})(?!\p{{L}})", "$1\x02$2"),
    ):
        numbers = F.regexp_replace(numbers, pattern, put)
    marked = marked.withColumn("_marked", F.when(F.col("_marked").rlike(r"\x03\x01\p{N}"), numbers).otherwise(F.col("_marked")))
    return marked.withColumn("words", F.split(F.lower("_marked"), r"[\x04-/:-@\[-`{-\x7f]+")).drop("_marked")


def _template_hash(word: Column) -> Column:
    return F.xxhash64(F.when(word < "\x04", F.substring(word, 1, 1)).otherwise(word))


def _windows(worded: DataFrame, key: str, length: int) -> DataFrame:
    """``key``, ``at`` (from 0) and the hash of every window of ``length`` template words."""
    hashed = worded.select(key, F.transform("words", _template_hash).alias("hashes"))
    starts = F.when(F.size("hashes") >= length, F.sequence(F.lit(1), F.size("hashes") - (length - 1)))
    return hashed.select(key, F.posexplode(F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, length)))).alias("at", "window"))


def _value(word: Column) -> Column:
    """What a slot holds; of a name, the last word."""
    return F.when(word >= "\x03", F.element_at(F.filter(F.split(word, "[\x01\x03]"), lambda w: w != ""), -1)).otherwise(word)


def _worded_items(items: DataFrame) -> DataFrame:
    """``item`` (a key), ``item_id``, ``item_words`` and ``names``, the names inside sentences; two rows where the first words of sentences can be names."""
    texts = items.where("item_id is not null").select("item_id", F.trim("text").alias("text")).distinct()
    opened = F.transform(F.split("text", r"(?<=[.?!:]\s)"), lambda s: F.concat(F.lower(F.substring(s, 1, 1)), s.substr(F.lit(2), F.length(s))))
    plain = with_words(texts.withColumn("as_is", F.col("text")).withColumn("text", F.array_join(opened, ""))).withColumnRenamed("words", "plain")
    both = with_words(plain.withColumn("text", F.concat(F.upper(F.substring("as_is", 1, 1)), F.expr("substring(as_is, 2)"))))
    names = F.transform(F.filter("plain", lambda w: (w >= "\x03") & (w < "\x04")), _value)
    long_enough = F.size(F.filter(F.split(spaced(F.col("as_is")), r"[\x00-/:-@\[-`{-\x7f]+"), lambda w: w != "")) >= SHORTEST
    rows = both.where(long_enough).select("item_id", names.alias("names"), F.explode(F.array("words", "plain")).alias("words"))
    rows = rows.select("item_id", "names", F.filter("words", lambda w: w != "").alias("item_words")).where(F.size("item_words") >= 3).distinct()
    return rows.withColumn("item", F.xxhash64("item_id", "item_words"))


def _texts_of(docs: DataFrame, aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` with the texts of their documents.

    They are wide, hold the items' words and grow in number with the documents, so
    only the ids are sent to every executor; the texts that these leave are shuffled.
    """
    ids = aligned.select("doc_id").distinct()
    return docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi").join(aligned.hint("merge"), "doc_id")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``at`` (word of the document where the item starts), ``coverage`` and ``changed_slots``."""
    items = stored(_worded_items(items), "items")
    windowed = items.select("item", F.col("item_words").alias("words"), F.least(F.size("item_words"), F.lit(WINDOW)).alias("length"))
    found = []
    # At most WINDOW - 2 lengths, and only one unless some items are very short.
    for (length,) in windowed.select("length").distinct().collect():
        wanted = stored(_windows(windowed.where(F.col("length") == length), "item", length).withColumnRenamed("at", "item_at"), "item-windows")
        found.append(_windows(with_words(docs.select("doc_id", "text")), "doc_id", length).join(broadcast_if_small(wanted), "window").select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("at"), "item_at"))
    if not found:
        found = [items.selectExpr("cast(null as long) doc_id", "item", "0 at", "0 item_at").limit(0)]
    shifts = reduce(DataFrame.union, found).groupBy("doc_id", "item", "at").agg(F.collect_set("item_at").alias("places"))
    # Any two alignments less than ``spread`` apart share one of two stretches.
    spread = F.greatest(F.lit(4), F.floor(F.size("item_words") / 4))
    stretch = F.floor(F.col("at") / spread)
    near = shifts.join(items.select("item", "item_words"), "item").withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    near = near.groupBy("doc_id", "item", "stretch").agg(F.sort_array(F.collect_list(F.struct(F.size("places").alias("n"), "at", "places")), False).alias("shifts"))
    # Each window of the item counts once, at the alignment with the most windows.
    hits = F.aggregate("shifts", F.array().cast("array<struct<place:int,at:int>>"), lambda done, s: F.concat(done, F.transform(F.array_except(s["places"], F.transform(done, lambda h: h["place"])), lambda k: F.struct(k.alias("place"), s["at"].alias("at")))))
    share = F.size("hits") / F.greatest(F.size("item_words") - (WINDOW - 1), F.lit(1))
    aligned = near.select("doc_id", "item", F.col("shifts")[0]["at"].alias("at"), hits.alias("hits")).join(items, "item").withColumn("coverage", share)
    aligned = stored(aligned.where(F.col("coverage") >= COVERAGE), "aligned")

    # Stored, as the words would else be split anew for every window.
    here = stored(with_words(_texts_of(docs, aligned)).drop("text"), "aligned-words")
    length = F.least(F.size("item_words"), F.lit(WINDOW))
    pairs = F.flatten(F.transform("hits", lambda h: F.zip_with(F.slice("item_words", h["place"] + 1, length), F.slice("words", h["place"] + h["at"] + 1, length), lambda a, b: F.struct(a.alias("was"), b.alias("now")))))
    pairs = F.array_distinct(F.filter(pairs, lambda p: (p["was"] < "\x04") & (F.substring(p["was"], 1, 1) == F.substring(p["now"], 1, 1))))
    slots = here.select("doc_id", "item_id", "at", "coverage", "names", (F.size("item_words") <= WINDOW).alias("short"), pairs.alias("pairs"))

    def opens(p: Column) -> Column:
        return (p["was"] >= "\x03") & ~F.array_contains("names", _value(p["was"]))

    kept = F.forall("pairs", lambda p: ~opens(p) | F.array_contains(F.split(p["now"], "[\x01\x03]"), F.split(p["was"], "[\x01\x03]")[1]))
    slots = slots.where(~F.col("short") | kept)
    values = F.array_distinct(F.transform(F.filter("pairs", lambda p: ~opens(p)), lambda p: F.struct(_value(p["was"]).alias("was"), _value(p["now"]).alias("now"))))
    consistent = F.size(values) == F.size(F.array_distinct(F.transform(values, lambda p: p["was"])))
    changed = F.size(F.array_distinct(F.filter(F.transform("pairs", lambda p: F.struct(_value(p["was"]).alias("was"), _value(p["now"]).alias("now"))), lambda p: p["was"] != p["now"])))
    return slots.where(consistent).groupBy("doc_id", "item_id").agg(F.min("at").alias("at"), F.max("coverage").alias("coverage"), F.min(changed).alias("changed_slots"))
