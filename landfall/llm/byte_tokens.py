"""Token ids of whole texts for byte-level tokenizers, in bulk.

Such a tokenizer never joins what stands before a space with what follows, nor a letter with the mark behind it, so
texts are cut there, every different piece is encoded once, and the ids are gathered from a bounded memory that
outlives a batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.token_ids import ID_TYPE, LETTER, MARK

#: White space as the tokenizer's splitter knows it.
SPACES = "\t-\r \u0085   -     　"
#: A space between other white space belongs to a longer run, so a text must not be cut there.
WITHIN_RUN = f"[{SPACES}] (?:[{SPACES}]|$)"
#: Marks the places where a text is cut.
CUT = "\0"
TEXTS_AT_ONCE = 1000
#: The ids that are remembered before the memory starts anew, which changes the speed and never the ids.
REMEMBERED_IDS = 5_000_000


def gather(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class WordMemory:
    """The ids of every word seen so far, end to end, and where those of each word lie."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, ID_TYPE), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: list[str], ids: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.places.update(zip(words, range(len(self.starts), len(self.starts) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter((i for some in ids for i in some), ID_TYPE, lengths.sum())])


class ByteTokenizer:
    """Encodes texts as the tokenizer of ``tokenizer_file`` does without special tokens around them."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([CUT, WITHIN_RUN, *added])
        self.memory = WordMemory()

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def places(self, words: list[str]) -> np.ndarray:
        """Where the memory holds each word; new ones are encoded first."""
        new = [w for w in dict.fromkeys(words) if w not in self.memory.places]
        if new:
            self.memory.add(new, self.encode_whole(new))
        return np.fromiter(map(self.memory.places.__getitem__, words), np.int64, len(words))

    def encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.memory.ids) > REMEMBERED_IDS:
            self.memory = WordMemory()
        whole = pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False)
        marked = pc.replace_substring(pc.if_else(pa.array(whole), "", texts), " ", f"{CUT} ")
        parts = pc.split_pattern(pc.replace_substring_regex(marked, f"([{LETTER}])([{MARK}])", rf"\1{CUT}\2"), CUT)
        different = parts.flatten().dictionary_encode()
        places = self.places(different.dictionary.to_pylist())[different.indices.to_numpy()]
        lengths = self.memory.lengths[places]
        ids, counts = gather(self.memory.starts[places], lengths, self.memory.ids), np.add.reduceat(lengths, parts.offsets.to_numpy()[:-1])
        if not whole.any():
            return ids, counts
        at = np.flatnonzero(whole)
        others = self.encode_whole(texts.take(pa.array(at)).to_pylist())
        pieces = np.split(ids, np.cumsum(counts)[:-1])
        for n, found in zip(at, others, strict=True):
            pieces[n], counts[n] = np.array(found, ID_TYPE), len(found)
        return np.concatenate(pieces), counts

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every ``TEXTS_AT_ONCE`` texts all their ids end to end, and how many each text has; a null text has none."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            yield self.encode_some(texts.slice(at, TEXTS_AT_ONCE).fill_null(""))
