import os
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitstar.llm import packing, token_files
from pitstar.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from pitstar.llm.tokens import encoder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def plain_ids(name, text, end):
    return np.array([*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_parts_give_the_ids_of_the_whole(name):
    pieces = [" ", " ", "  ", "\n", "\t", "\0", "a", "Bc", "'s", "'S", "7", "é", "é", "İ", "!", ".,", " ", "漢", "ᄀ", "ᅡ", "<|endoftext|>", "_", "½"]
    draw = np.random.default_rng(2)
    for _ in range(1500):
        text = "".join(draw.choice(pieces, draw.integers(0, 20)))
        assert encoder(tokenizer_file(name)).ids(text).tolist() == plain_ids(name, text, 0)[:-1].tolist(), repr(text)


def test_strings_of_special_tokens_are_those_tokens():
    found = encoder(tokenizer_file(WORD_TOKENIZER)).ids("see <|endoftext|> here").tolist()
    assert found == plain_ids(WORD_TOKENIZER, "see <|endoftext|> here", 2)[:-1].tolist() and len(found) == 3


def test_store_round_trip(spark, corpus, texts, tmp_path):
    path = token_files.write_token_store(corpus, str(tmp_path / "store"), tokenizer_file(WORD_TOKENIZER), 2)
    start = 0
    for got in sorted(token_files.read_token_store(spark, path).collect(), key=lambda r: r.doc_id):
        ids = plain_ids(WORD_TOKENIZER, texts[got.doc_id], 2)
        assert (got.start, bytes(got.ids)) == (start, ids.tobytes())
        start += len(ids)
    assert token_files.read_token_store(spark, path).count() == len(texts)


def test_codes_are_short_enough_and_decode():
    fibonacci = [1, 1]
    while len(fibonacci) < 45:
        fibonacci.append(sum(fibonacci[-2:]))
    for counts in ({7: 5}, {0: 1, 9: 1}, dict(enumerate(fibonacci))):
        lengths = token_files.code_lengths(counts)
        assert max(lengths.values()) <= token_files.MAX_BITS and sum(2.0**-n for n in lengths.values()) <= 1
        book = token_files.Codebook(lengths)
        ids = np.random.default_rng(0).choice(list(counts), 3000)
        assert (book.decode(*book.encode(ids), len(ids)) == ids).all()


def test_pieces_cover_every_document_once(corpus, texts):
    pieces = packing.pack(corpus, tokenizer_file(BYTE_TOKENIZER), 0, open_windows=8).toPandas()
    total = 0
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = plain_ids(BYTE_TOKENIZER, texts[doc_id], 0)
        assert b"".join(map(bytes, own["ids"])) == ids.tobytes() and set(own["doc_tokens"]) == {len(ids)}
        total += len(ids)
    assert set(pieces["doc_id"]) == set(texts)
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert all((s["offset"] == s["length"].cumsum() - s["length"]).all() and s["length"].sum() <= 1024 for _, s in sequences)
    assert len(sequences) * 1024 < 1.05 * total


def test_empty_tables(spark, nothing, tmp_path):
    path = token_files.write_token_store(nothing, str(tmp_path / "store"), tokenizer_file(WORD_TOKENIZER), 2)
    assert token_files.read_token_store(spark, path).count() == 0
    assert packing.pack(nothing, tokenizer_file(BYTE_TOKENIZER), 0).count() == 0
