import os

import numpy as np
import pytest

import corpus_pipeline
from pitstar.llm import decontamination, language, severity


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").cache()


def test_languages_of_held_out_documents(labelled):
    profiles = language.learn_profiles(labelled.where("doc_id % 4 != 2"))
    got = language.predict(labelled.where("doc_id % 4 = 2 and text is not null"), profiles).toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.98
    assert got["lang_score"].between(0, 1).all()


def test_texts_without_letters_have_no_language(spark, labelled, corpus, nothing):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 - 34"), (4, "the")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.predict(odd, language.learn_profiles(labelled)).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred != "und"
    assert {r.lang_pred for r in language.predict(corpus, language.learn_profiles(nothing)).collect()} == {"und"}


def test_severity_of_held_out_documents(spark, labelled, data_root, nothing):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = severity.train(docs, labels.where("doc_id % 4 != 2"))
    assert (np.diff(model.thresholds) > 0).all()
    got = severity.score(docs.join(labels.where("doc_id % 4 = 2"), "doc_id"), model).toPandas()
    assert got.loc[got["toxic"] == 1, "toxic_pred"].mean() > 0.8
    assert got.loc[got["toxic"] == 0, "toxic_pred"].mean() < 0.02
    empty = severity.train(nothing, labels)
    assert {r.severity for r in severity.score(labelled.limit(5), empty).collect()} == {0.0}


def test_leaks_in_scripts_without_blanks(spark):
    # Questions made up for the test.
    item = "一个农民有十二只羊和五头牛，请问他一共有多少只动物？"
    docs = [(1, f"今天的练习：{item}谢谢。"), (2, "一个学生有很多书，他每天都在图书馆里看书。"), (3, "plain words only")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 1)]


def test_leaks_with_changed_values(spark):
    # Questions made up for the test.
    item = "If Tom has 5 apples weighing 3 kg and gives 5 apples to Anna then how many apples are left today?"
    docs = [(1, f"Intro text here. {item} End."), (2, "If Tom has 7 apples weighing 9 lb and gives 7 apples to Bob then how many apples are left today?"), (3, "If Tom has 7 apples weighing 9 lb and gives 8 apples to Bob then how many apples are left today?"), (4, None), (5, ""), (6, "So, what is love now? Yes."), (7, "how many apples are left today and why")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item), (2, "What is love now"), (3, None), (4, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed_slots for r in decontamination.find_leaks(docs, items).collect()}
    assert got.pop((1, 1)) == 0 and got.pop((2, 1)) >= 3 and set(got) <= {(6, 2)}
    assert decontamination.find_leaks(docs.limit(0), items).count() == decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_with_shifted_words_and_names_anywhere(spark):
    # Questions made up for the test.
    trip = "On the first day of the trip a young writer left the old town of Paris by train and reached the coast before noon, where two friends from school were waiting with a small boat and some fresh bread for lunch."
    apples = "Anna has 5 apples. Anna gives 2 apples to Ben. How many apples does Anna have?"
    items = [(1, trip), (2, "What is the capital of France?"), (3, apples)]
    docs = [
        (1, trip.replace("Paris", "New York")),
        (2, trip.replace("Paris by", "Paris very early by")),
        (3, "Q: What is the capital of France?"),
        (4, "London is the capital of England."),
        (5, apples.replace("Anna", "Mary")),
        (6, apples.replace("Anna has", "Mary has")),
        (7, "then, what is the capital of France"),
    ]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1), (2, 1), (3, 2), (5, 3), (7, 2)}


def test_planted_items_are_found(spark, labelled, data_root):
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    texts = {r.item_id: r.text for r in items.collect()}
    wanted = {(r.doc_id, k) for r in labelled.collect() for k, t in texts.items() if t in (r.text or "")}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(labelled, items).collect()} == wanted


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stages_take_odd_and_empty_input(spark, small, corpus, nothing):
    for docs in (corpus, nothing):
        for name, stage in corpus_pipeline.STAGES:
            left = stage(spark, docs, small)
            kept = {r.doc_id for r in left.select("doc_id").collect()}
            assert kept <= {r.doc_id for r in docs.select("doc_id").collect()}
            if name != "packing":
                assert left.columns == docs.columns
                assert len(kept) >= 0.75 * docs.count()


def test_only_ids_of_leaked_documents_are_broadcast(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string")
    aligned = spark.createDataFrame([(2, ["a", "b"]), (2, ["c"])], "doc_id long, item_words array<string>")
    found = decontamination._texts_of(docs, aligned)
    assert sorted(map(tuple, found.collect())) == [(2, "two", ["a", "b"]), (2, "two", ["c"])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and all("item_words" not in line for line in plan.split("\n") if "BroadcastHashJoin" in line)
