import datetime as dt

from pitstar.operators.bridge import TASK_ROWS, bridge, dealt
from pitstar.operators.events import event_bridge
from pitstar.spec import Spec, SpecError

import pytest

MIN, MAX = dt.datetime(1970, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59)
T2 = dt.datetime(2024, 2, 1)

SPEC = Spec.from_dicts(
    [
        {"name": "parents", "key": ["pid"], "hooks": [{"name": "_hook__p__id", "keyset": "t.p.id", "expression": "pid", "primary": True}]},
        {"name": "others", "key": ["qid"], "hooks": [{"name": "_hook__q__id", "keyset": "t.q.id", "expression": "qid", "primary": True}]},
        {
            "name": "children",
            "key": ["cid"],
            "hooks": [
                {"name": "_hook__c__id", "keyset": "t.c.id", "expression": "cid", "primary": True},
                {"name": "_hook__p__id", "keyset": "t.p.id", "expression": "pid"},
                {"name": "_hook__q__id", "keyset": "t.q.id", "expression": "qid"},
            ],
        },
    ]
).validate()

SCHEMA = "pit string, hk string, _record__updated_at timestamp_ntz, _record__valid_from timestamp_ntz, _record__valid_to timestamp_ntz, _record__is_current int"


def _parent(spark, name, pit_col, hook_col, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumnRenamed("pit", pit_col).withColumnRenamed("hk", hook_col).selectExpr(f"'{name}' as peripheral", "*")


def test_touching_intervals_do_not_match(spark):
    child = spark.createDataFrame(
        [("c1", "t.c.id|1", "t.p.id|1", "t.q.id|1", T2, MIN, T2, 0)],
        "_pit_hook__c__id string, _hook__c__id string, _hook__p__id string, _hook__q__id string, _record__updated_at timestamp_ntz, _record__valid_from timestamp_ntz, _record__valid_to timestamp_ntz, _record__is_current int",
    )
    parents = {
        "parents": _parent(spark, "parents", "_pit_hook__p__id", "_hook__p__id", [("p1", "t.p.id|1", T2, T2, MAX, 1)]),
        "others": _parent(spark, "others", "_pit_hook__q__id", "_hook__q__id", [("q1", "t.q.id|1", T2, T2, MAX, 1)]),
    }
    rows = bridge(child, "children", SPEC, parents).collect()
    assert len(rows) == 1
    assert rows[0]["_pit_hook__p__id"] is None and rows[0]["_record__valid_to"] == T2


def test_two_split_parents_give_four_rows(spark):
    child = spark.createDataFrame(
        [("c1", "t.c.id|1", "t.p.id|1", "t.q.id|1", MIN, MIN, MAX, 1)],
        "_pit_hook__c__id string, _hook__c__id string, _hook__p__id string, _hook__q__id string, _record__updated_at timestamp_ntz, _record__valid_from timestamp_ntz, _record__valid_to timestamp_ntz, _record__is_current int",
    )
    def split(pre):
        return [(pre + "a", "x", T2, MIN, T2, 0), (pre + "b", "x", T2, T2, MAX, 1)]

    p = _parent(spark, "parents", "_pit_hook__p__id", "_hook__p__id", [(a, "t.p.id|1", *rest) for a, _, *rest in split("p")])
    q = _parent(spark, "others", "_pit_hook__q__id", "_hook__q__id", [(a, "t.q.id|1", *rest) for a, _, *rest in split("q")])
    rows = bridge(child, "children", SPEC, {"parents": p, "others": q}).collect()
    assert len(rows) == 4
    empty = [r for r in rows if r["_record__valid_from"] >= r["_record__valid_to"]]
    assert len(empty) == 2 and all(r["_record__valid_from"] == T2 == r["_record__valid_to"] for r in empty)


def test_spec_rejects_diamonds_and_missing_primary():
    diamond = [
        {"name": "top", "key": ["t"], "hooks": [{"name": "_hook__t__id", "keyset": "t", "expression": "t", "primary": True}]},
        {"name": "a", "key": ["a"], "hooks": [{"name": "_hook__a__id", "keyset": "a", "expression": "a", "primary": True}, {"name": "_hook__t__id", "keyset": "t", "expression": "t"}]},
        {"name": "b", "key": ["b"], "hooks": [{"name": "_hook__b__id", "keyset": "b", "expression": "b", "primary": True}, {"name": "_hook__t__id", "keyset": "t", "expression": "t"}]},
        {"name": "c", "key": ["c"], "hooks": [{"name": "_hook__c__id", "keyset": "c", "expression": "c", "primary": True}, {"name": "_hook__a__id", "keyset": "a", "expression": "a"}, {"name": "_hook__b__id", "keyset": "b", "expression": "b"}]},
    ]
    with pytest.raises(SpecError):
        Spec.from_dicts(diamond).validate()
    with pytest.raises(SpecError):
        Spec.from_dicts([{"name": "x", "key": ["x"], "hooks": [{"name": "_hook__x__id", "keyset": "x", "expression": "x"}]}]).validate()


def test_joins_on_a_large_bridge_are_dealt_to_tasks_of_bounded_size(spark):
    rows = spark.range(5).selectExpr("concat('p', id) as _pit_hook__p__id", "id")
    assert dealt(rows, "_pit_hook__p__id", 10 * TASK_ROWS).rdd.getNumPartitions() == 11
    assert dealt(rows, "_pit_hook__p__id", 3).rdd.getNumPartitions() == 1
    assert dealt(rows, "_pit_hook__p__id", None) is rows


def test_events_are_the_same_however_many_tasks_attach_them(spark):
    spec = Spec.from_dicts([{"name": "parents", "key": ["pid"], "hooks": [{"name": "_hook__p__id", "keyset": "t.p.id", "expression": "pid", "primary": True}], "events": [{"name": "p_made", "expression": "made"}]}])
    frame = spark.sql("select concat('p', id) as _pit_hook__p__id, concat('2024-01-0', id + 1) as made from range(4)")
    linked = frame.selectExpr("'parents' as peripheral", "_pit_hook__p__id")
    one, several = event_bridge(linked, "parents", spec, {"parents": frame}), event_bridge(linked, "parents", spec, {"parents": frame}, 4 * TASK_ROWS)
    assert several.rdd.getNumPartitions() == 5
    assert sorted(several.collect()) == sorted(one.collect()) and several.count() == 4
