import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from pitstar.llm import stored, token_links
from pitstar.llm.tokens import CachingEncoder

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def one_by_one(texts):
    """Groups and links of every text, from the tokenizers themselves."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    to_byte = {pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0]: c for c in range(128)}
    out = {}
    for i, text in texts.items():
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a_ids, tokens = a.ids, a.tokens
        b = b_model.encode(text or "")
        data = (" " + (text or "")).encode()
        pieces = [b_model.id_to_piece(x) for x in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(x) else p.replace("▁", " ").encode() for p, x in zip(pieces, b)]
        if not text or b"".join(b_bytes) != data:
            out[i] = (0, 0, "", [])
            continue
        # Letters of ASCII bytes are known; every other letter stands for one byte as well.
        a_ends = np.cumsum([len(t) for t in tokens]).tolist()
        assert a_ends[-1] == len(data) and all(to_byte.get(c, 128) == (d if d < 128 else 128) for c, d in zip("".join(tokens), data))
        b_ends = np.cumsum([len(t) for t in b_bytes]).tolist()
        groups, links, at_a, at_b = [], [], 0, 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            to_a, to_b = a_ends.index(cut, at_a) + 1, b_ends.index(cut, at_b) + 1
            groups.append(",".join(map(str, a_ids[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
            links.append((a_ids[to_a - 1], b[to_b - 1]))
            at_a, at_b = to_a, to_b
        out[i] = (len(a_ids), len(b), ";".join(groups), links)
    return out


@pytest.fixture(scope="module")
def texts(texts):
    """Texts made up for the test: marks of special tokens, the second tokenizer's own blank, runs of blanks and line breaks."""
    odd = ["see <|endoftext|> here </s>", "a ▁b", "▁", " x", "x ", "\n\ny\n z\n\n  w\n", "  two  blanks　wide line", "\ttab\r\nend", "don't we'll 3.14 你好世界 ไทย"]
    return texts | {20_000 + k: t for k, t in enumerate(odd)}


@pytest.fixture(scope="module")
def aligned(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    return stored.stored(token_links.aligned_tokens(docs, *FILES), "aligned")


def test_groups_and_links_equal_the_tokenizers(aligned, one_by_one):
    found = {r.doc_id: (r.n_a, r.n_b, r.groups, [(x >> 32, x & 0xFFFFFFFF) for x in r.links]) for r in aligned.collect()}
    assert found == one_by_one
    assert aligned.where("n_groups != size(links)").isEmpty()  # one pair ends each group


@pytest.mark.parametrize("rows", [0, 1_000_000])
def test_ratings_equal_counting(aligned, one_by_one, rows, monkeypatch):
    monkeypatch.setattr(token_links, "broadcast_if_small", lambda df: stored.broadcast_if_small(df, rows))
    counts = Counter(x for *_, links in one_by_one.values() for x in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rated = token_links.rated_links(aligned, stored.stored(token_links.link_counts(aligned), "counts"))
    found = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in rated.collect()}
    assert found == {i: (len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)) for i, (*_, links) in one_by_one.items()}


@pytest.mark.parametrize("kind", [token_links.OVERLAP, token_links.GROUP, token_links.END])
def test_products_equal_pairs(kind):
    rng = np.random.default_rng(3)
    a, b = (np.append(np.sort(rng.choice(np.arange(1, 300), 90, replace=False)), 300) for _ in range(2))
    cuts = sorted(set(a) & set(b))
    group = {e: next(c for c in cuts if c >= e) for e in [*a, *b]}
    linked = {
        token_links.OVERLAP: lambda i, j: max(np.append(0, a)[i], np.append(0, b)[j]) < min(a[i], b[j]),
        token_links.GROUP: lambda i, j: group[a[i]] == group[b[j]],
        token_links.END: lambda i, j: a[i] == b[j],
    }[kind]
    found = list(zip(*(x.tolist() for x in token_links.linked_tokens(a, b, kind))))
    assert found == [(i, j) for i in range(len(a)) for j in range(len(b)) if linked(i, j)]


def test_empty_table(nothing):
    assert token_links.aligned_tokens(nothing, *FILES).count() == 0


def test_parts_met_first_stay_known(monkeypatch):
    monkeypatch.setattr(token_links, "KNOWN_PARTS", 3)
    monkeypatch.setattr(token_links, "LASTING_PARTS", 2)
    aligner = token_links.Aligner(*FILES, token_links.END)
    aligner.align(["red green blue grey"])
    first = list(aligner)[:2]
    aligner.align(["pink"])
    assert list(aligner) == [*first, " pink"]


def test_parts_share_their_numbers_of_tokens():
    aligner = token_links.Aligner(*FILES, token_links.END)
    aligner.align(["one two three", "three four five"])
    numbers = [found[2] for found in aligner.values()]
    assert len(numbers) > 4 and len({id(n) for n in numbers}) == len(set(numbers))


def test_special_tokens_take_up_no_memory_until_a_text_holds_one():
    encoder = CachingEncoder(FILES[0])
    encoder.ids("one two")
    assert "_marked" not in vars(encoder)
    mark = encoder._marks[0]
    assert encoder.ids(f"one {mark}").tolist() == Tokenizer.from_file(FILES[0]).encode(f"one {mark}", add_special_tokens=False).ids
