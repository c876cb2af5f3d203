"""Pack tokenized documents into training sequences of equal length and balanced cost.

Every document is tokenized, closed with an end id and cut into full sequences
and one rest. The rests are packed in groups of bounded size: a group gets as
many sequences as its tokens need, and in descending order of length each rest
goes to the sequence with the lowest estimated cost that has room for it. The
cost of a piece is linear in its tokens plus quadratic for attention. A rest
that fits nowhere whole is cut to fill the sequences with room, cheapest first.
So only one sequence of each group is not full.

Packing needs no shuffle: a task packs what it reads, group by group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import column
from kestrel.llm.token_ids import encoder, tokenizer_folder
from kestrel.runtime import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# A task packs rests together up to this many tokens.
GROUP_TOKENS = 2_000_000
# Cost of attention between two tokens of a piece, against the linear cost of one token.
ATTENTION_COST = 1 / 4096

_PIECES = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """(piece, start in piece, length, sequence, offset) for pieces no longer than ``capacity``."""
    sequences = -(-sum(lengths) // capacity)
    room, cost = np.full(sequences, capacity), np.zeros(sequences)
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[piece]
        while left:
            fits = np.flatnonzero(room >= left)
            if not len(fits):
                fits = np.flatnonzero(room)
            s = int(fits[cost[fits].argmin()])
            length = min(left, int(room[s]))
            placed.append((piece, start, length, s, capacity - int(room[s])))
            room[s] -= length
            cost[s] += length + ATTENTION_COST * length * length
            start, left = start + length, left - length
    return placed


def _packer(folder: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(folder)
        # Numbers from one partition lie apart from those of every other.
        sequence = TaskContext.get().partitionId() << 40
        rows, rests, waiting = [], [], 0

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)
            rows.clear()
            return batch

        def pack_rests(sequence: int) -> int:
            used = 0
            for piece, start, length, s, offset in assign([len(ids) for _, _, ids, _ in rests]):
                doc_id, before, ids, total = rests[piece]
                rows.append((doc_id, before + start, length, ids[start : start + length].tobytes(), total, sequence + s, offset))
                used = max(used, s + 1)
            rests.clear()
            return sequence + used

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or ""), END_ID).astype("<u4")
                whole = len(ids) - len(ids) % SEQUENCE_TOKENS
                for start in range(0, whole, SEQUENCE_TOKENS):
                    rows.append((doc_id, start, SEQUENCE_TOKENS, ids[start : start + SEQUENCE_TOKENS].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                if whole < len(ids):
                    rests.append((doc_id, whole, ids[whole:].copy(), len(ids)))
                    waiting += len(ids) - whole
                if waiting >= GROUP_TOKENS:
                    sequence, waiting = pack_rests(sequence), 0
                if len(rows) >= 2000:
                    yield flush()
        pack_rests(sequence)
        if rows:
            yield flush()

    return pack


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its token ids.

    ``token_ids`` holds little-endian unsigned 32-bit numbers (``numpy.frombuffer(x, "<u4")``).
    A null or empty text is the end id alone. Each row of ``docs`` is packed
    on its own, also where a doc_id repeats or is null.
    """
    texts = docs.select(column(docs, "doc_id").cast("bigint").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    return texts.mapInArrow(_packer(tokenizer_folder(tokenizers)), _PIECES)


def packed_documents_job(spark, data_dir: str) -> DataFrame:
    """Pack all documents of a data set; a checksum stands for the ids of each piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("*", F.crc32("token_ids").alias("ids_crc32")).drop("token_ids")
