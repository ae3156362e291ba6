import numpy as np
import pytest

from pitstar.llm import repeated_bytes

WINDOW = repeated_bytes.WINDOW


def without_repeats(texts):
    """Every window of every text counted in a dictionary."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    places = {}
    for t in data.values():
        for k in range(len(t) - WINDOW + 1):
            places[t[k : k + WINDOW]] = places.get(t[k : k + WINDOW], 0) + 1
    out = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, np.int8)
        for k in range(len(t) - WINDOW + 1):
            if places[t[k : k + WINDOW]] > 1:
                gone[k : k + WINDOW] = 1
        out[i] = (len(t), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), bytes(b for b, g in zip(t, gone) if not g))
    return out


def removed(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def test_repeats_equal_counted_windows(corpus, texts):
    assert removed(repeated_bytes.drop_repeated_bytes(corpus)) == without_repeats(texts)


@pytest.fixture(scope="module")
def periodic():
    """Texts made up for the test: periods, one passage in many surroundings, and strings just below and at the window."""
    rng = np.random.default_rng(5)

    def noise(n):
        return "".join(map(chr, rng.integers(97, 123, n)))

    passage, other = noise(190), noise(230)
    made = ["a" * 900, "ab" * 300, noise(70) * 6, passage[:150] * 2, noise(199), "é" * 150, None, ""]
    made += [noise(60) + passage + noise(40) for _ in range(40)] + [noise(30) + other + noise(90) for _ in range(30)]
    made += [noise(50) + other[:199] + noise(50), noise(50) + other[:200] + noise(50), other]
    return dict(enumerate(made))


@pytest.mark.parametrize("shard_segments", [3, 5000])
def test_common_passages_and_periods(spark, periodic, shard_segments):
    docs = spark.createDataFrame(list(periodic.items()), "doc_id long, text string").repartition(3)
    assert removed(repeated_bytes.drop_repeated_bytes(docs, shard_segments)) == without_repeats(periodic)


def test_merged_parts_equal_one_part(monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(97, 99, 3000).astype(np.uint8).tobytes()
    segments = [base[s : s + 200 + int(rng.integers(0, 200))] for s in rng.integers(0, 2600, 60)]
    weights = np.ones(len(segments), np.int64)
    whole = [x.tolist() for x in repeated_bytes.repeated_windows(segments, weights)]
    monkeypatch.setattr(repeated_bytes, "PART_SUFFIXES", 900)
    assert [x.tolist() for x in repeated_bytes.repeated_windows(segments, weights)] == whole


def test_repeated_rows_and_empty_table(spark, nothing):
    rows = [(1, "x" * 10 + "".join(chr(97 + k * k % 26) for k in range(7)) + "".join(map(str, range(100))))] * 2
    twice = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.n_removed, r.n_spans) for r in twice] == [(len(rows[0][1]), 1)] * 2
    assert repeated_bytes.drop_repeated_bytes(nothing).count() == 0
