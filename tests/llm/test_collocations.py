import re
from collections import Counter

import pytest

from pitstar.llm import collocations


def counted(rows, least):
    """All phrases of every language, counted and scored one by one."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    long = {p: c for p, c in f.items() if len(p) > 2 and c >= least}
    covered = set()
    for p, c in long.items():
        if len(p) == 4:
            covered |= {q for q in ((p[0], *p[1:3]), (p[0], *p[2:])) if 100 * c >= 50 * f[q]}
    out = {}
    for p, a in long.items():
        if p in covered:
            continue
        cuts = [(1_000_000 * a * a // (f[p[: k + 1]] * f[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        out[p[0], " ".join(p[1:])] = (a, f[p[: k + 1]], f[(p[0], *p[k + 1 :])], n[p[0]], score)
    return out


@pytest.fixture(scope="module")
def texts(corpus):
    return [(r.lang, r.text) for r in corpus.select("lang", "text").collect()]


@pytest.mark.parametrize("route_suffixes", [400, 6_000_000])
def test_scores_equal_counting(corpus, texts, route_suffixes):
    found = collocations.find_collocations(corpus, 4, route_suffixes).collect()
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == counted(texts, 4)
    assert len(found) > 100


def test_best_are_in_order(corpus, texts):
    wanted = sorted(((lang, -v[-1], -v[0], phrase.encode()) for (lang, phrase), v in counted(texts, collocations.LEAST).items()))
    found = sorted(collocations.best_collocations(corpus, 20).collect(), key=lambda r: (r.lang, r.rank))
    first = [w for lang in sorted({w[0] for w in wanted}) for w in [v for v in wanted if v[0] == lang][:20]]
    assert [(r.lang, -r.score, -r.a, r.phrase.encode()) for r in found] == first


def test_small_gathers_and_empty_table(corpus, texts, nothing, monkeypatch):
    assert collocations.best_collocations(nothing, 5).count() == 0
    gathered = collocations.Gathered()
    gathered.add("A b, a B\x0bc\ta\xa0b".encode())
    assert list(gathered) == [b".", b"a", b"b", b"c", "a\xa0b".encode()]
    assert [x.tolist() for x in gathered.suffixes()] == [[1, 3], [2, 4], [0, 0], [2, 1]]
