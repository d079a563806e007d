"""SentencePiece BPE encoding through a table of prefixes, and decoding.

For every prefix of a text, a merge tokenizer has exactly one last token. An automaton finds all pieces that end
at a place; the last token there is the one piece that fits behind the last token of the text before it. Two
tokens fit when encoding their joined text gives the same two tokens. With the table filled from left to right,
the ids are read backwards from its end, in one pass and without a queue of merges.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.token_ids import ID_TYPE, LETTER, MARK, ChunkEncoder, id_lists

SPACE = "▁"
#: The last token of an empty text, or of one that ends in a character without a piece.
NONE = -1
REMEMBERED_PAIRS = 1_000_000
TOKENS_PER_BATCH = 1_000_000

#: Text falls apart before a space mark, around a line break, and between a Latin letter and a mark behind it,
#: as long as no piece of the model reaches across one of these places.
CHUNKS = f"{SPACE}*[{LETTER}]++(?=[{MARK}])|\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
JOINED = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.|[{LETTER}][{MARK}]", re.DOTALL)


class PrefixEncoder:
    """Encodes as the library does, for a BPE model with byte fallback and no rewriting of characters."""

    def __init__(self, model_file: str):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(lib.get_piece_size()) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.text = {i: lib.id_to_piece(i) for i in ids}
        self.id = {t: i for i, t in self.text.items()}
        self.score = {t: lib.get_score(i) for i, t in self.text.items()}
        self.byte = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, t in self.text.items():
            if self.merged(t) == [t]:
                self.automaton.add_word(t, (len(t), i))
        self.automaton.make_automaton()
        self.chunks = re.compile(CHUNKS if not any(map(JOINED.search, self.text.values())) else r"(?s).+")
        self.encoder = ChunkEncoder(lambda chunks: map(self.encode_chunk, chunks))

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by the rule itself: join the neighbours whose joined piece scores best, leftmost first."""
        parts: list[str] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (both := parts[i] + parts[after[i]]) in self.score:
                heapq.heappush(queue, (-self.score[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], after[i] = both, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def pair_fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoded text."""
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        a, b = self.text[left], self.text[right]
        found = self.fits[left, right] = self.merged(a + b) == [a, b]
        return found

    def encode_chunk(self, chunk: str) -> list[int]:
        """The ids of ``chunk``; characters that no piece holds become the ids of their bytes."""
        size, fits = len(chunk), self.fits
        last = [NONE] * (size + 1)
        length = [1] * (size + 1)
        for end, (n, piece) in self.automaton.iter(chunk):
            end += 1
            if last[end] == NONE:
                before = last[end - n]
                fit = before == NONE or fits.get((before, piece))
                if fit or fit is None and self.pair_fits(before, piece):
                    last[end], length[end] = piece, n
        ids: list[int] = []
        while size:
            piece = last[size]
            ids += [piece] if piece != NONE else [self.byte[b] for b in reversed(chunk[size - 1].encode())]
            size -= length[size]
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed."""
        return self.encoder.ids(self.chunks.findall(SPACE + text.replace(" ", SPACE))) if text else b""

    def decode(self, packed: bytes) -> str:
        return self.library.decode(np.frombuffer(packed, ID_TYPE).tolist())


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded``, one row per input row. No begin or end ids are
    added. A null or empty text has no ids and decodes to an empty text. Null ids and repeated rows are kept; an
    empty table gives an empty result; other columns are ignored. The model file must be readable on every
    executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(model_file)
        for batch in batches:
            first, tokens, packed = 0, 0, []
            for at, text in enumerate(batch[1], 1):
                packed.append(encoder.encode(text.as_py() or ""))
                tokens += len(packed[-1]) // ID_TYPE.itemsize
                if tokens >= TOKENS_PER_BATCH or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch[0].slice(first, at - first), id_lists(packed), pa.array(map(encoder.decode, packed), pa.string())],
                        ["doc_id", "ids", "decoded"],
                    )
                    first, tokens, packed = at, 0, []

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, f"doc_id {id_type}, ids array<int>, decoded string")
