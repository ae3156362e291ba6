import pytest
from pyspark.sql import functions as F

from pitstar.sources.sinks import write_clustered


@pytest.fixture
def small_parts(spark):
    names = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.enabled")
    was = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], "64k")
    yield
    for n, v in was.items():
        spark.conf.set(n, v)


def test_a_value_with_most_rows_is_written_by_several_tasks_in_sorted_files(spark, small_parts, tmp_path):
    rows = spark.range(0, 60_000, numPartitions=6).select(F.when(F.col("id") % 50 == 0, "b").otherwise("a").alias("kind"), F.xxhash64("id").alias("day"))
    write_clustered(rows, str(tmp_path / "t"), ["kind"], ["day"])
    files = list((tmp_path / "t" / "kind=a").glob("*.parquet"))
    assert len(files) > 2
    for f in files:
        days = [r.day for r in spark.read.parquet(str(f)).collect()]
        assert days == sorted(days)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 60_000


def test_gathered_rows_are_written_where_they_are(spark, small_parts, tmp_path):
    days = spark.range(0, 3_000, numPartitions=3).select(F.xxhash64("id").alias("day"))
    rows = days.withColumn("kind", F.lit("a")).union(days.withColumn("kind", F.lit("b")))
    write_clustered(rows, str(tmp_path / "t"), ["kind"], ["day"], gathered=True)
    for kind in "ab":
        files = list((tmp_path / "t" / f"kind={kind}").glob("*.parquet"))
        assert len(files) == 3
        for f in files:
            found = [r.day for r in spark.read.parquet(str(f)).collect()]
            assert len(found) == 1_000 and found == sorted(found)
