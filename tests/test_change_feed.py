"""The feed of random snapshots, made up for the test, replayed on an empty copy."""

import datetime as dt
import random

from pitstar.operators.change_feed import change_feed


def test_replayed_feed_gives_every_state(spark):
    rng = random.Random(1)
    times = [dt.datetime(2026, 3, d, 6, 0, 0, d) for d in range(1, 7)]
    # The fourth load is empty but for one key, and keys may repeat with other contents.
    rows = [(k, t, rng.choice("abc")) for t in times for k in "pqrstuv" for _ in range(rng.choice([0, 1, 1, 2])) if t != times[3] or k == "p"] + [("p", times[3], "a")]
    feed = change_feed(
        spark.createDataFrame(rows, "business_key string, loaded_at timestamp_ntz, record_hash string"), spark.createDataFrame([(t,) for t in times], "loaded_at timestamp_ntz")
    ).collect()
    assert len(feed) == len({(r.business_key, r.loaded_at) for r in feed})
    copy = {}
    for t in times:
        for r in (r for r in feed if r.loaded_at == t):
            assert copy.get(r.business_key) == r.previous_hash != r.record_hash
            assert r.operation == ("insert" if r.previous_hash is None else "update" if r.record_hash else "delete")
            copy[r.business_key] = r.record_hash
        state = {}
        for k, at, h in rows:
            if at == t:
                state[k] = max(h, state.get(k, ""))
        assert {k: h for k, h in copy.items() if h} == state
