import brute
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitstar.llm import line_templates, repeated_spans, similar_documents, similar_vectors


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_all_pairs(corpus, texts, length, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(corpus, length, percent).collect()}
    assert got == brute.shingle_groups(texts, length, percent)


def test_sets_above_the_threshold_share_a_leaf_and_pass_the_bound():
    draw = np.random.default_rng(3)
    for size in [1, 2, 5, 6, 7, 9, 13, 40, 300, 2000]:
        for _ in range(20):
            x = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
            swapped = int(size * 15 / 200)
            y = np.unique(np.concatenate([x[swapped:], draw.integers(0, 1 << 63, int(draw.integers(0, swapped + 1)), np.uint64)]))
            common = len(np.intersect1d(x, y))
            if 100 * common >= 85 * (len(x) + len(y) - common):
                assert np.intersect1d(similar_documents.leaf_keys(x, 85), similar_documents.leaf_keys(y, 85)).size


def test_unlike_short_texts_share_no_leaf():
    draw = np.random.default_rng(4)
    for size in (1, 2, 3):
        keys = [similar_documents.leaf_keys(np.unique(draw.integers(0, 1 << 63, size, np.uint64)), 80) for _ in range(50)]
        assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


def test_members_of_a_large_leaf_meet_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "LEAF_PART", 20)
    # Points below 100 are one component, the others are on their own.
    members = spark.range(200).selectExpr("1L leaf", "id point")
    joined = members.where("point < 100").selectExpr("point", "0L component_id")
    ones = np.eye(1, similar_documents.GROUPS, dtype="<u4").tobytes()
    shown = members.select("point", F.lit(1).cast("long").alias("n_shingles"), F.lit(ones).alias("counts"))
    got = {(r.a, r.b) for r in similar_documents._searched(members, joined, shown, 80, False).collect()}
    assert got == {(a, b) for b in range(100, 200) for a in range(b)}
    placed = members.selectExpr("point", "if(point < 100, 0L, point) joined", "0L main", "5L mains", "5L others")
    tasks = placed.select(F.explode(similar_documents._tasks()).alias("part")).groupBy("part").count().collect()
    assert max(r["count"] for r in tasks) < 100


def test_near_copies_that_only_link_in_a_chain_are_one_group(spark):
    words = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(words[4 * k : 4 * k + 120])) for k in range(20)]
    got = similar_documents.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: g for i, (_, g) in brute.shingle_groups(dict(rows), 4, 85).items()}


def test_texts_become_sets_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(similar_documents, "TEXTS", 4)
    batches = [pd.DataFrame({"doc_id": range(n)}) for n in (9, 0, 4)]
    assert [b["doc_id"].tolist() for b in similar_documents._few_at_a_time(iter(batches))] == [[0, 1, 2, 3], [4, 5, 6, 7], [8], [0, 1, 2, 3]]


def test_repeated_spans_equal_plain_search(corpus, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_spans.drop_repeated_spans(corpus).collect()}
    assert got == brute.without_repeats(texts, repeated_spans.WINDOW)


def test_words_with_like_hashes_are_told_apart(spark):
    """The two numbers share half of the bits of their hashes."""
    tail = " alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    rows = {1: "8680" + tail, 2: "141092" + tail}
    got = repeated_spans.drop_repeated_spans(spark.createDataFrame(list(rows.items()), "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in got.collect()} == rows


def test_index_finds_every_pattern():
    text = np.append(np.random.default_rng(1).integers(1, 5, 400), 0)
    index = repeated_spans.FMIndex(text, 5, 13)
    for length in (1, 3, 6):
        starts = np.arange(len(text) - length)
        lo, hi = index.search([text[starts + k] for k in range(length)])
        for s in starts:
            assert hi[s] - lo[s] == sum((text[k : k + length] == text[s : s + length]).all() for k in starts)


def test_recurring_lines_stay_in_the_first_document_only(spark):
    line = "visits since Monday in total: {} from here"
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(k, f"{letters[k] * 3} text of its own {letters[k + 1]} that stays\n{line.format(k * 7)}") for k in range(12)] + [(12, line.format(5)), (13, None), (14, ""), (15, "short line\nshort line")]
    rows += [(k, f"short line\nit was the user {letters[k - 16] * 3} who left") for k in range(16, 30)]
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    was = dict(rows)
    assert got[0] == was[0] and got[16] == was[16].split("\n")[1] and 12 not in got
    assert all(got[k] == was[k].split("\n")[0] for k in range(1, 12)) and not set(range(17, 30)) & set(got)
    assert (got[13], got[14], got[15]) == (None, "", "short line\nshort line")


def test_long_lines_need_fewer_documents_than_short_ones(spark):
    passage = " ".join(f"w{'abcdefgh'[k % 8]}{'xyz' * (k // 8)}" for k in range(60))
    rows = [(k, f"own{'abcdefghijkl'[k]}\n\nall rights\n{k}") for k in range(12)]
    rows += [(20, f"first\n{passage}"), (21, f"second\n{passage}"), (22, "a line of six words here"), (23, "a line of six words here")]
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    was = dict(rows)
    assert all(got[k] == was[k] for k in (0, 20, 22, 23)) and got[21] == "second"
    assert all(got[k] == was[k].replace("all rights\n", "") for k in range(1, 12))


def test_lines_with_several_fields_recur(spark):
    # Names and towns made up for the test.
    names, towns = "Anna Ben Cleo Dora Emil Finn Gita Hugo Ines Jan Kim Lea".split(), "Rome Paris Oslo Bonn Lima Cairo Quito Bern Riga Kiev Minsk Delhi".split()
    rows = [(k, f"own {n}\nThis post was written by {n} in {t} today") for k, (n, t) in enumerate(zip(names, towns))]
    # One document with many variants of a line is still one document.
    rows += [(50, "\n".join(f"we like to eat {n} most" for n in names)), (51, "we like to eat bread most"), (52, "\n\nThis post was written by Max in Kyoto today")]
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    was = dict(rows)
    assert got == {k: was[k].split("\n")[0] if 0 < k < 12 else was[k] for k in was if k != 52}


def test_recurring_lines_equal_plain_search(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    plain = brute.boilerplate_lines(texts, lambda n: max(2, line_templates.MIN_DOCUMENTS - n // line_templates.WORDS_PER_DOCUMENT), line_templates.LEADING, line_templates.MIN_WORDS)
    assert plain and {(r["_doc"], r["line_no"]) for r in line_templates.recurring_lines(docs).collect()} == plain


def test_lines_that_cannot_recur_are_not_stored(spark, monkeypatch):
    kept, stored = [], line_templates.stored

    def noted(df, name):
        table = stored(df, name)
        kept.append((name, table.count()))
        return table

    monkeypatch.setattr(line_templates, "stored", noted)
    rows = [(k, f"{chr(0x4E00 + k)} opens this text alone\nread more about all of our other offers on this page") for k in range(30)]
    found = line_templates.recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["_doc"], r["line_no"]) for r in found) == [(k, 1) for k in range(1, 30)]
    assert dict(kept)["lines-of-leaves"] == 30 and max(n for _, n in kept) == 30


def test_boilerplate_keeps_columns_and_odd_rows(corpus, texts):
    left = line_templates.drop_boilerplate(corpus)
    assert left.columns == corpus.columns
    assert {10_000, 10_001, 10_003} <= {r.doc_id for r in left.collect()} <= set(texts)


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + draw.normal(size=(20, 16)) * 0.3, np.repeat(base[:1], 5, 0), base[:3] * 1e200])
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None, 1.0]), (905, [1.0, 0.0]), (906, [2.0, 0.1])]
    got = {r.id: (r.n_links, r.component_id) for r in similar_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.abs(x).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    linked = [(a, b) for a in range(len(x)) for b in range(a) if near[a, b]] + [(905, 906)]
    groups = brute.smallest_reachable([i for i, _ in rows], linked)
    assert got == {i: (sum(i in pair for pair in linked), groups[i]) for i, _ in rows}


def test_tiles_meet_without_a_shuffle(spark, tmp_path):
    rows = [(1, 2, [1.0, 0.0], 0.1), (2, 2, [0.9, 0.1], 0.1), (3, 2, [-1.0, 0.0], 0.1), (4, 3, [1.0, 0.0, 0.0], 0.1)]
    spark.createDataFrame(rows, "tile long, size long, centre array<double>, radius double").write.parquet(f"{tmp_path}/tiles")
    pairs = similar_vectors._tile_pairs(spark.read.parquet(f"{tmp_path}/tiles"), 0.45)
    assert {(r.tile_a, r.tile_b) for r in pairs.collect()} == {(1, 1), (1, 2), (2, 2), (3, 3), (4, 4)}
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark, nothing):
    assert similar_documents.similar_groups(nothing).count() == 0
    assert repeated_spans.drop_repeated_spans(nothing).count() == 0
    assert line_templates.drop_boilerplate(nothing).count() == 0
    assert similar_vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
