"""Public tokenizers inside Spark tasks.

The driver reads a vocabulary file once and sends its bytes along with the
tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import sentencepiece
import tiktoken

# How a text is cut before byte pairs are merged.
BYTE_BPE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(2)
def byte_bpe(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of ranks; the id after the last one stands for the end of a text."""
    merges = _ranks(ranks)
    return tiktoken.Encoding("byte_bpe", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: max(merges.values()) + 1})


@lru_cache(2)
def piece_bpe(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(2)
def byte_bpe_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of each id of a byte-level BPE tokenizer."""
    by_id = {rank: token for token, rank in _ranks(ranks).items()}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


@lru_cache(2)
def piece_bpe_bytes(model: bytes) -> list[bytes]:
    """The bytes of each id of a piece tokenizer, with its space mark as a space."""
    pieces = piece_bpe(model)
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.vocab_size())]
