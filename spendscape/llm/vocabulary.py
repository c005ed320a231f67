"""Byte-level BPE vocabularies in the tiktoken rank format."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from spendscape.errors import InputError
from spendscape.llm.arrays import (
    SPACE,
    to_binary_array,
    is_continuation,
    join_bytes,
    map_code_points,
)

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern. It splits text into pieces that are BPE-encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CLASSES = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1

# The vocabulary is broadcast to every executor. The largest published ones are a few megabytes.
MAX_FILE_BYTES = 32 << 20


def read_ranks(path: str | Path | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file on the driver. A token's rank is also its ID.

    ``path`` defaults to ``DEFAULT_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment
    variable.
    """
    vocab_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if vocab_path.stat().st_size > MAX_FILE_BYTES:
        raise InputError(f"{vocab_path} is larger than {MAX_FILE_BYTES} bytes")
    entries = (
        line.split() for line in vocab_path.read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise InputError(f"{vocab_path} lacks a token for some single byte")
    return ranks


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize ``texts``, returning all ``SPLIT_PATTERN`` matches and their row bounds.

    Comparing the classes of adjacent characters is many times faster than iterating over regex
    matches.
    """
    joined, offsets = join_bytes(texts, b"")
    data = np.frombuffer(joined + b"   ", np.uint8)
    byte_offsets = np.flatnonzero(~is_continuation(data))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = map_code_points(
        code_points, lambda char: _CLASSES.match(char).lastindex, np.uint8
    )
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(byte_offsets, offsets)] = True
    is_piece_start = is_text_start | (char_classes != np.roll(char_classes, 1))

    # Split off the last whitespace character before non-whitespace. A space joins the next piece.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITESPACE_CLASS)
        & is_piece_start[1:]
        & ~is_text_start[1:]
    )
    is_piece_start[last_whitespace], is_piece_start[last_whitespace + 1] = (
        True,
        code_points[last_whitespace] != SPACE,
    )

    apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(contraction[1:], start=1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_text_start[matches + i]
            ]
        is_piece_start[matches + 1], is_piece_start[matches + len(contraction)] = (
            False,
            True,
        )

    starts = byte_offsets.compress(is_piece_start)
    return to_binary_array(starts, data), np.searchsorted(starts, offsets)
