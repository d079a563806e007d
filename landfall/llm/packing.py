"""Packing tokenized documents into training sequences of one length, by harmonic classes.

A piece of up to ``1/k`` of a sequence belongs to class ``k``, and a sequence of that class takes exactly ``k``
pieces. A length that would leave much of such a sequence empty is cut: first a piece that fills its share
exactly, then the rest in the same way. Every worker fills the sequences of each class on its own, with no
exchange between workers and only the open sequences in memory. What is left in open sequences at the end of a
partition is laid end to end; its last stretch ends in sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.token_ids import ID_TYPE, LETTER, MARK, ChunkEncoder

SEQUENCE_TOKENS = 4096
#: The share of a sequence that a class may leave empty before its documents are cut.
EMPTY_SHARE = 1 / 32
ROWS_PER_BATCH = 4000
WIDTH = ID_TYPE.itemsize


def _byte_names() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


BYTE_NAMES = _byte_names()

PIECES = "doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def harmonic_cuts(tokens: int, size: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int]]:
    """Cut ``tokens`` into pieces; yields each piece's length and its class, the pieces that fill a sequence."""
    while tokens:
        share = size // tokens
        if share and size - share * tokens <= EMPTY_SHARE * size:
            yield tokens, share
            return
        piece = size // (share + 1)
        yield piece, share + 1
        tokens -= piece


def power_of_two_cuts(tokens: int, size: int) -> Iterator[int]:
    """Lengths that add up to ``tokens``: full sequences first, then ever smaller powers of two."""
    while tokens:
        length = size if tokens >= size else 1 << (tokens.bit_length() - 1)
        yield length
        tokens -= length


class SequencePacker:
    """Fills the sequences of one partition; gives rows of ``PIECES`` as sequences fill up."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // WIDTH
            yield doc_id, start, length, ids, doc_tokens, self.next_id, offset
            offset += length
        self.next_id += 1

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        start, total = 0, len(ids) // WIDTH
        for length, share in harmonic_cuts(total, self.size):
            waiting = self.open.setdefault(share, [])
            waiting.append((doc_id, start, ids[start * WIDTH : (start + length) * WIDTH], total))
            start += length
            if len(waiting) == share:
                yield from self._close(self.open.pop(share))

    def finish(self) -> Iterator[tuple]:
        rest = [piece for _, waiting in sorted(self.open.items()) for piece in waiting]
        self.open.clear()
        rest.reverse()
        for room in power_of_two_cuts(sum(len(p[2]) // WIDTH for p in rest), self.size):
            taken = []
            while room:
                doc_id, start, ids, total = rest.pop()
                length = min(room, len(ids) // WIDTH)
                taken.append((doc_id, start, ids[: length * WIDTH], total))
                if length * WIDTH < len(ids):
                    rest.append((doc_id, start + length, ids[length * WIDTH :], total))
                room -= length
            yield from self._close(taken)


class WordEncoder:
    """Encodes texts for a tokenizer that drops white space, so that no token spans two words.

    Words of Latin letters go straight to the tokenizer's merge model, which is several times faster than its whole
    chain, if a few probes show that the chain does no more to them than lower-casing and spelling out bytes.
    """

    WORDS = re.compile(f"[{LETTER}]++(?=[{MARK}])|[^ \n]+")
    LATIN = re.compile(f"[{LETTER}]+")
    PROBES = ("Word", "ÉTÉ", "straße", "o")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        parted, joined = self.whole_chain(["word", "...", "word..."])[:2], self.whole_chain(["word..."])[0]
        self.split = self.WORDS.findall if sum(parted, []) == joined else re.compile(r"[^ \n]+").findall
        self.direct = all(self.latin(p) == ids for p, ids in zip(self.PROBES, self.whole_chain(self.PROBES), strict=True))
        self.encoder = ChunkEncoder(self.encode_words)

    def whole_chain(self, words: Sequence[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def latin(self, word: str) -> list[int]:
        spelled = word.lower() if word.isascii() else word.lower().encode().decode("latin-1").translate(BYTE_NAMES)
        return [t.id for t in self.tokenizer.model.tokenize(spelled)]

    def encode_words(self, words: Sequence[str]) -> Iterator[list[int]]:
        latin = [self.direct and self.LATIN.fullmatch(w) is not None for w in words]
        others = iter(self.whole_chain([w for w, simple in zip(words, latin, strict=True) if not simple]))
        return (self.latin(w) if simple else next(others) for w, simple in zip(words, latin, strict=True))

    def encode(self, text: str) -> bytes:
        return self.encoder.ids(self.split(text))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every whole text, add ``end_id``, and deal all ids into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence, without gaps).
    Each id of each input row lies in exactly one piece. A null or empty text is the one id ``end_id``. Repeated
    rows and null ids are packed like any other. An empty table gives an empty result. Other columns are ignored.
    The tokenizer must drop white space, and its file must be readable on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_file), end_id.to_bytes(WIDTH, "little")
        packer = SequencePacker(size, TaskContext.get().partitionId() << 33)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch[0], batch[1], strict=True):
                    yield from packer.add(doc_id.as_py(), encoder.encode(text.as_py() or "") + end)
            yield from packer.finish()

        yield from in_batches(rows(), schema)

    id_type = docs.select(id_col).schema[0].dataType
    ddl = PIECES.format(id=id_type.simpleString())
    schema = pa.schema(
        [("doc_id", _arrow_type(docs, id_col)), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
         ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, ddl)


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.select(column).schema[0].dataType)


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of a bounded number of rows."""
    block: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*block, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for row in rows:
        block.append(row)
        if len(block) == ROWS_PER_BATCH:
            yield batch()
            block.clear()
    if block:
        yield batch()
