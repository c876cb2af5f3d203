"""Byte pair encoding against tiktoken, whole and after edits."""

from __future__ import annotations

import os
import random
import sys
import unicodedata

import numpy as np
import pytest

from kestrel.llm.byte_pairs import EditableText, byte_pairs, decode_documents, encode_documents, pieces
from kestrel.llm.token_ids import encoder


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def reference():
    return encoder(os.environ["TOKENIZER_DIR"])


def _ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def _random_text(rng: random.Random, length: int) -> str:
    some = ["'", "'re", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "a", "the", "ing", " token", "É", "ß", "12", "½", "!", "==", "🙂", "漢字", "́", "\x00"]
    return "".join(rng.choice(some) if rng.random() < 0.8 else chr(rng.randrange(32, 0x2FFF)) for _ in range(length))


def test_random_texts_get_the_same_ids(pairs, reference):
    rng = random.Random(1)
    for _ in range(1500):
        text = _random_text(rng, rng.randrange(60))
        packed = pairs.encode(text)
        assert _ids(packed) == reference.encode_ordinary(text), repr(text)
        assert pairs.decode(packed) == text.encode()


def test_every_assigned_character_splits_as_in_the_reference(pairs, reference):
    for start in range(0, sys.maxunicode, 256):
        chars = [chr(c) for c in range(start, min(start + 256, sys.maxunicode)) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
        text = "".join(f"a{c}a 1{c}1 .{c}." for c in chars)
        assert _ids(pairs.encode(text)) == reference.encode_ordinary(text), hex(start)


def test_long_pieces_take_time_in_proportion(pairs, reference):
    for text in ("a" * 50_000, " " * 20_000 + "x", "漢" * 5_000, "ab" * 20_000, "=-" * 20_000):
        assert _ids(pairs.encode(text)) == reference.encode_ordinary(text)


def test_neighbours_agree_with_merging_them(pairs):
    rng = random.Random(5)
    tokens = [t for t in pairs.ranks if len(t) < 9]
    by_start = {}
    for token in tokens:
        by_start.setdefault(token[:1], []).append(token)
    for _ in range(40_000):
        a = rng.choice(tokens)
        # Half of the second tokens begin like the first one ends, where merges across the border are likelier.
        b = rng.choice(by_start[a[-1:]] if rng.random() < 0.5 and a[-1:] in by_start else tokens)
        assert pairs.compatible(a, b) == (pairs.merged(a + b, len(pairs.ranks)) == (a, b)), (a, b)


def test_windows_do_not_change_the_split():
    rng = random.Random(2)
    for _ in range(300):
        text = _random_text(rng, 80)
        whole = [p for some in pieces(text) for p in some]
        assert "".join(whole) == text
        for window in (3, 7, 20):
            assert [p for some in pieces(text, window=window) for p in some] == whole


def test_edits_and_appends_equal_a_new_encoding(pairs, reference):
    rng = random.Random(3)
    for _ in range(60):
        kept = EditableText(pairs, _random_text(rng, 40))
        for _ in range(25):
            start = rng.randrange(len(kept.text) + 1)
            end = min(len(kept.text), start + rng.randrange(6))
            if rng.random() < 0.4:
                start = end = len(kept.text)
            kept.replace(start, end, _random_text(rng, rng.randrange(4)))
            assert kept.ids() == reference.encode_ordinary(kept.text)


def test_an_edit_touches_only_its_neighbourhood(pairs):
    kept = EditableText(pairs, "some plain words " * 5000)
    assert kept.replace(40_000, 40_001, "X y") < 10
    kept = EditableText(pairs, "a" * 100_000)
    calls = pairs.compatible.cache_info()
    kept.append("b")
    after = pairs.compatible.cache_info()
    assert after.hits + after.misses - calls.hits - calls.misses < 50


def test_documents_make_the_round_trip(spark, reference):
    texts = ["", None, "It's  a text.\n", "<|endoftext|>", "x" * 3000]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", ""), (0, "again", "")], "doc_id int, text string, token_ids string")
    rows = decode_documents(encode_documents(docs)).collect()
    assert len(rows) == 7
    got = {(r["doc_id"], bytes(r["decoded"]).decode()): _ids(bytes(r["token_ids"])) for r in rows}
    assert got == {(r["doc_id"], r["text"] or ""): reference.encode_ordinary(r["text"] or "") for r in docs.collect()}
    assert decode_documents(encode_documents(docs.limit(0))).count() == 0
