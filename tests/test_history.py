import datetime as dt

from pyspark.sql import functions as F

from pitstar.operators.capture import capture_changes
from pitstar.operators.history import scd2_history, scd2_increment

T1, T2, T3 = "1704067200.0", "1706745600.0", "1709251200.0"
MIN, MAX = dt.datetime(1970, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59)
D1, D2, D3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def _snap(spark, rows):
    return spark.createDataFrame(rows, "id bigint, v string, _load_id string, _row_id string")


def test_capture_keeps_first_sighting_and_ignores_returns(spark):
    snap = _snap(spark, [(1, "A", T1, "r1"), (1, "B", T2, "r2"), (1, "A", T3, "r3"), (1, "A", T3, "r4")])
    raw = capture_changes(snap)
    got = sorted((r["v"], r["_record__loaded_at"]) for r in raw.collect())
    assert got == [("A", D1), ("B", D2)]
    assert capture_changes(snap, raw).count() == 0


def test_null_and_empty_string_hash_apart(spark):
    snap = spark.createDataFrame([(1, None, T1, "a"), (1, "", T1, "b")], "id bigint, v string, _load_id string, _row_id string")
    assert capture_changes(snap).select("_record__hash").distinct().count() == 2


def _history(spark, mode="previous_load"):
    raw = capture_changes(_snap(spark, [(1, "A", T1, "r1"), (1, "B", T2, "r2"), (1, "C", T3, "r3")]))
    h = scd2_history(raw, ["id"], mode)
    return {r["v"]: r for r in h.collect()}, raw


def test_history_previous_load(spark):
    h, _ = _history(spark)
    assert (h["A"]._record__valid_from, h["A"]._record__valid_to, h["A"]._record__updated_at) == (MIN, D2, D2)
    assert (h["B"]._record__valid_from, h["B"]._record__valid_to, h["B"]._record__updated_at) == (D1, D3, D3)
    assert (h["C"]._record__valid_from, h["C"]._record__valid_to, h["C"]._record__updated_at) == (D2, MAX, D3)
    assert [h[v]._record__version for v in "ABC"] == [3, 2, 1]
    assert [h[v]._record__is_current for v in "ABC"] == [0, 0, 1]


def test_history_own_load(spark):
    h, _ = _history(spark, "own_load")
    assert [h[v]._record__valid_from for v in "ABC"] == [MIN, D2, D3]


def test_neighbours_increment(spark):
    _, raw = _history(spark)
    inc = {r["v"]: r for r in scd2_increment(raw, ["id"], D3, D3, "neighbours").collect()}
    assert set(inc) == {"B", "C"}
    assert (inc["B"]._record__valid_from, inc["B"]._record__valid_to, inc["B"]._record__version, inc["B"]._record__is_current) == (MIN, D3, 2, 0)
    assert (inc["C"]._record__valid_from, inc["C"]._record__valid_to, inc["C"]._record__version) == (D2, MAX, 1)
    full = scd2_increment(raw, ["id"], D3, D3, "full")
    assert full.count() == 3
    assert full.where(F.col("_record__is_current") == 1).count() == 1


def test_versions_and_history_of_a_numeric_key_need_one_shuffle(spark, tmp_path, capsys):
    rows = [(1, "A", T1, "r1"), (1, "B", T2, "r2"), (1, "A", T3, "r3"), (2, "A", T2, "r4"), (None, "A", T1, "r5")]
    _snap(spark, rows).write.parquet(str(tmp_path / "t"))
    snap = spark.read.parquet(str(tmp_path / "t"))
    history = scd2_history(capture_changes(snap, key=["id"]), ["id"])
    history.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(str, history.collect())) == sorted(map(str, scd2_history(capture_changes(snap), ["id"]).collect()))


def test_texts_that_hash_alike_stay_one_version(spark):
    # Made-up keys that hold the separator of the hashed text.
    snap = spark.createDataFrame([("a|b", "c", T1, "r1"), ("a", "b|c", T2, "r2")], "id string, v string, _load_id string, _row_id string")
    assert [r["id"] for r in capture_changes(snap, key=["id"]).collect()] == ["a|b"]
