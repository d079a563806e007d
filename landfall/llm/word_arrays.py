"""Texts of an Arrow column cut into words all at once."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = " "


def byte_table(separators: Iterable[str], marks: dict[str, str] | None = None) -> bytes:
    """A table for ``cut_words``: small letters for A-Z, a space for each of ``separators``, and the changes of ``marks``."""
    changes = dict(zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", strict=True))
    changes |= dict.fromkeys(separators, SEPARATOR) | (marks or {})
    return bytes.maketrans(*("".join(chars).encode("ascii") for chars in (changes.keys(), changes.values())))


class Words(NamedTuple):
    """``codes`` point into ``different``, all words end to end; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    different: pa.Array
    codes: np.ndarray
    first: np.ndarray


def cut_words(texts: pa.Array, table: bytes, alone: str | None = None) -> Words:
    """Replace every ASCII character by ``table`` and cut at spaces; runs of spaces give empty words.

    A null text is one empty word. ``alone`` is a character that always makes a word of its own.
    """
    texts = pc.cast(texts.fill_null(""), pa.large_string())
    _, offsets, data = texts.buffers()
    replaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, replaced], offset=texts.offset)
    if alone:
        texts = pc.replace_substring(texts, alone, f" {alone} ")
    parts = pc.split_pattern(texts, SEPARATOR)
    words = parts.flatten().dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64), parts.offsets.to_numpy().astype(np.int64))
