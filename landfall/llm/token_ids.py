"""Token ids as packed bytes, and a bounded memory of the ids of recurring stretches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

#: Latin letters (but İ, whose small form is two characters) and ASCII marks, for the brackets of a pattern.
#: The signs × and ÷ stand among the letters of Latin-1 and are none.
LETTER, MARK = "A-Za-zÀ-ÖØ-öø-įı-ɏ", r"""!-/:-@\[-`{-~"""
ID_TYPE = np.dtype("<u4")
REMEMBERED = 500_000


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering the ids of chunks seen before.

    Right only for chunks that a tokenizer never joins. The memory holds at most ``REMEMBERED`` chunks and
    starts anew when full, which changes the speed and never the ids.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Iterable[Sequence[int]]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def ids(self, chunks: Sequence[str]) -> bytes:
        known = self.known
        if missing := list(set(chunks).difference(known)):
            if len(known) + len(missing) > REMEMBERED:
                known.clear()
                missing = list(set(chunks))
            for chunk, ids in zip(missing, self.encode(missing), strict=True):
                known[chunk] = np.asarray(ids, ID_TYPE).tobytes()
        return b"".join(map(known.__getitem__, chunks))


def id_lists(packed: Sequence[bytes]) -> pa.ListArray:
    """An Arrow column of integer lists from packed ids."""
    offsets = np.cumsum([0] + [len(p) // ID_TYPE.itemsize for p in packed])
    values = np.frombuffer(b"".join(packed), ID_TYPE).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
