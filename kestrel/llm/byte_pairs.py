"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Merging byte pairs by rank gives every prefix of a piece exactly one encoding, and
that encoding without its last token is the encoding of a shorter prefix. So one
token for each prefix, its last, holds the encodings of all of them. The last token
of a longer prefix is the one that the merges would leave beside the token before
it. This takes time in proportion to a piece's length, however long it is, and what
is known of a prefix stays true whatever follows: a text can grow or be edited, and
only what lies near the change is encoded again.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import column
from kestrel.llm.token_ids import PIECES, VOCABULARY, tokenizer_folder
from kestrel.runtime import read_table

# The pattern's white space is that of Unicode, without the four ASCII separators that Python adds.
_SPLIT = regex.compile(PIECES.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
# Whether a match ends where it does depends on at most this many characters behind it.
_LOOKAHEAD = 2
_WINDOW = 1_000_000
# An encoder remembers the ids of this many pieces, and of pieces up to this length.
_KNOWN_PIECES = 400_000
_KNOWN_LENGTH = 64


def pieces(text: str, start: int = 0, window: int = _WINDOW) -> Iterator[list[str]]:
    """The parts of ``text`` from ``start`` on that are encoded separately, some at a time.

    ``start`` must be where a part begins. A long text is matched window by window.
    """
    width = window
    while start < len(text):
        end = start + width
        found, at = _SPLIT.findall(text, start, end), min(end, len(text))
        if end < len(text):
            # Text behind the window could have changed the last matches.
            while found and at > end - _LOOKAHEAD:
                at -= len(found.pop())
            if not found:
                width *= 2
                continue
        yield found
        start, width = at, window


class BytePairs(dict):
    """Encodes and decodes by merge ranks; as a dictionary, it remembers the packed ids of pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.compatible = lru_cache(1 << 17)(self._compatible)
        self.halves: dict[bytes, tuple[bytes, ...]] = {}

    def merged(self, text: bytes, below: int) -> tuple[bytes, ...]:
        """``text`` after merging neighbours of the lowest rank, the first of equals, as long as it is ``below`` a rank."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that a token had at its left (0) or right end (-1) while it was merged, each with the rank that ended it."""
        edge, end = [], len(self.ranks)
        while True:
            edge.append((token, end))
            if len(token) == 1:
                return edge[::-1]
            end = self.ranks[token]
            if token not in self.halves:
                self.halves[token] = self.merged(token, end)
            token = self.halves[token][side]

    def _compatible(self, before: bytes, token: bytes) -> bool:
        """Whether the merges leave these two tokens side by side; after nothing, whether they leave the token whole.

        They do unless two parts that met at the border merged before either went into a larger part of its own token.
        """
        right = self._edge(token, 0)
        if any(len(self.halves.get(part, "12")) != 2 for part, _ in right):
            return False
        if not before:
            return True
        left, i, j = self._edge(before, -1), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, len(self.ranks))
            # Of equal merges, the one further left comes first.
            if across < a_ends and across <= b_ends and across < len(self.ranks):
                return False
            if i + 1 == len(left) and j + 1 == len(right):
                return True
            if a_ends <= b_ends and i + 1 < len(left):
                i += 1
            else:
                j += 1

    def extend(self, text: bytes, last: list[int]) -> list[int]:
        """Extends ``last``, the length of the last token of each prefix from length 0 on, to all prefixes of ``text``."""
        ranks, compatible, longest = self.ranks, self.compatible, self.longest
        for end in range(len(last), len(text) + 1):
            # Just one length is right. Often the last token of the prefix before goes on by this byte.
            length = last[end - 1] + 1
            start = end - length
            token = text[start:end]
            if token not in ranks or not compatible(text[start - last[start] : start], token):
                for length in range(1, min(end, longest) + 1):
                    start = end - length
                    token = text[start:end]
                    if token in ranks and compatible(text[start - last[start] : start], token):
                        break
                else:
                    raise ValueError("the vocabulary lacks a single byte")
            last.append(length)
        return last

    def read(self, text: bytes, last: list[int]) -> list[int]:
        """The ids of ``text`` from its prefixes; a piece that is a token is that token."""
        if text in self.ranks:
            return [self.ranks[text]]
        ids, end = [], len(text)
        while end:
            ids.append(self.ranks[text[end - last[end] : end]])
            end -= last[end]
        return ids[::-1]

    def __missing__(self, piece: str) -> bytes:
        text = piece.encode()
        packed = np.array(self.read(text, [0] if text in self.ranks else self.extend(text, [0])), "<u4").tobytes()
        if len(piece) <= _KNOWN_LENGTH:
            if len(self) >= _KNOWN_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return b"".join(b"".join(map(self.__getitem__, some)) for some in pieces(text))

    def decode(self, packed: bytes) -> bytes:
        """The bytes of the text that has these ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class EditableText:
    """A text that keeps its encoding through edits."""

    def __init__(self, pairs: BytePairs, text: str = ""):
        self.pairs, self.text = pairs, ""
        self.ends: list[int] = []
        self.parts: list[tuple[bytes, list[int]]] = []
        self.append(text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> int:
        """Puts ``new`` in the place of the characters from ``start`` to ``end``; returns how many pieces were split anew."""
        first = bisect_right(self.ends, start - _LOOKAHEAD)
        at = self.ends[first - 1] if first else 0
        grown = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        old_ends = {e + grown: i + 1 for i, e in enumerate(self.ends[first:], first) if e >= end}
        ends, parts, rest = [], [], len(self.ends)
        for piece in (p for some in pieces(self.text, at, 1000) for p in some):
            at += len(piece)
            ends.append(at)
            parts.append(self._part(piece.encode(), self.parts[first] if not parts and first < len(self.parts) else (b"", [0])))
            if at in old_ends:
                # From a common border on, both texts split alike.
                rest = old_ends[at]
                break
        self.ends[first:] = ends + [e + grown for e in self.ends[rest:]]
        self.parts[first:] = parts + self.parts[rest:]
        return len(parts)

    def _part(self, text: bytes, old: tuple[bytes, list[int]]) -> tuple[bytes, list[int]]:
        """The prefixes of a piece, taken over from ``old`` as far as the bytes agree."""
        same = len(os.path.commonprefix([text, old[0]]))
        return text, self.pairs.extend(text, old[1][: same + 1])

    def ids(self) -> list[int]:
        return [i for part in self.parts for i in self.pairs.read(*part)]


@cache
def byte_pairs(folder: str, vocabulary: str = VOCABULARY) -> BytePairs:
    """This process's encoder for a rank file: one base64 token and its rank a line."""
    with open(os.path.join(folder, vocabulary), "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _mapped(folder: str, method: str, kind: pa.DataType):
    """Replaces the last column of each batch by what ``method`` makes of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = getattr(byte_pairs(folder), method)
        for batch in batches:
            # Row by row, so that the values of a batch of long texts aren't all held as Python objects.
            made = pa.array((work(value.as_py()) for value in batch.column(batch.num_columns - 1)), kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=[*batch.schema.names[:-1], "made"])

    return run


def encode_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, token_ids) of every row; the ids are little-endian unsigned 32-bit numbers.

    A null text counts as empty, and an empty text has no ids. Names of special
    tokens are ordinary text. Rows that repeat a doc_id, or have none, each give a row.
    """
    text = F.coalesce(column(docs, "text").cast("string"), F.lit(""))
    return docs.select(column(docs, "doc_id").cast("bigint").alias("doc_id"), text.alias("text")).mapInArrow(
        _mapped(tokenizer_folder(tokenizers), "encode", pa.binary()), "doc_id bigint, made binary"
    ).withColumnRenamed("made", "token_ids")


def decode_documents(encoded: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, token_ids, decoded) of every encoded row; ``decoded`` holds the bytes of the text."""
    return encoded.select("doc_id", "token_ids", F.col("token_ids").alias("made")).mapInArrow(
        _mapped(tokenizer_folder(tokenizers), "decode", pa.binary()), "doc_id bigint, token_ids binary, made binary"
    ).withColumnRenamed("made", "decoded")


def encoded_documents_job(spark, data_dir: str) -> DataFrame:
    """Encode all documents of a data set and decode them again; digests stand for the ids and the bytes."""
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
