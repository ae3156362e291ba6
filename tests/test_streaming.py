import datetime as dt
import os

import pytest

from pitstar.plans import stream_jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _versions(spark, rows):
    """Versions made up for the test: (key, hash, day of the load)."""
    days = [("things", k, h, dt.datetime(2026, 3, d)) for k, h, d in rows]
    return spark.createDataFrame(days, "resource string, business_key string, _record__hash string, _record__loaded_at timestamp_ntz")


def test_late_versions_are_slotted_in(spark):
    one, two = [("a", "h1", 1), ("a", "h3", 3), ("b", "h4", 2)], [("a", "h2", 2), ("a", "h3", 3), ("b", "h5", 4), (None, "h6", 1)]
    late = stream_jobs.history_of_deliveries(spark, [_versions(spark, one), _versions(spark, two)])
    found = {r.record_hash: r for r in late.collect()}
    start, end = dt.datetime(1970, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59)
    assert [(found[h].version, found[h].valid_from.day, found[h].valid_to.day, found[h].is_current, found[h].arrived_late) for h in ("h1", "h2", "h3")] == [
        (3, start.day, 2, 0, False),
        (2, 1, 3, 0, True),
        (1, 2, end.day, 1, False),
    ]
    assert late.count() == 6 and not found["h5"].arrived_late and found["h6"].is_current == 1
    turned = stream_jobs.history_of_deliveries(spark, [_versions(spark, two), _versions(spark, one), _versions(spark, one + two)])
    assert sorted(map(str, turned.drop("arrived_late").collect())) == sorted(map(str, late.drop("arrived_late").collect()))


@pytest.fixture(scope="module")
def in_parts(spark, small, tmp_path_factory):
    """The small tables, each as a folder of two files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in os.listdir(small):
        if name.startswith(("landing_", "api_pages")):
            spark.read.parquet(f"{small}/{name}").repartition(2).write.parquet(f"{folder}/{name}")
    return str(folder)


@pytest.mark.parametrize("job", ["stream_history", "stream_ingest_pages", "stream_capture", "stream_landing_validation", "stream_order_day_counts", "stream_lifetime_value"])
def test_streams_read_tables_of_several_files(spark, small, in_parts, job):
    def rows(folder):
        return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in getattr(stream_jobs, job)(spark, folder).collect())

    assert rows(in_parts) == rows(small) != []
