"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import base64
import os
from functools import cache

import tiktoken

# How a text is cut before bytes are merged, as this family of vocabularies was built.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


@cache
def encoder(folder: str, vocabulary: str = VOCABULARY) -> tiktoken.Encoding:
    """This process's encoder for a rank file: one base64 token and its rank a line.

    It knows no special tokens, so their names in a text are ordinary text.
    """
    with open(os.path.join(folder, vocabulary), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(vocabulary, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or else the one that TOKENIZER_DIR names; every executor must be able to read it."""
    found = folder or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the folder with the vocabulary file, or set TOKENIZER_DIR")
    return found
