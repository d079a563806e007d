"""Token ids in files of directly addressable codes.

An id is cut into chunks of eight bits. The lowest chunks of all ids stand side by side on the first level, with a bit
each that tells whether the id goes on; the next chunks of those that do stand on the second level, and so on.
Common ids below 256 take one byte. A directory holds the number of set bits before every run of ``RUN`` bits, so the
place of an id's next chunk is found by counting within one run: any token, or any stretch of tokens, is read without
decoding what stands before it.

A file holds whole documents in the order of their ids::

    magic, documents, tokens, levels, entries of each level        64-bit integers
    ids of documents, whether each has one, ends of their tokens   64-bit integers, bytes, 64-bit integers
    for each level: chunks, bits that continue, directory          bytes, bytes, 64-bit integers
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from landfall.llm.byte_tokens import ByteTokenizer
from landfall.llm.storage import stored
from landfall.llm.token_ids import ID_TYPE
from landfall.plans.workspace import new_workspace

MAGIC = int.from_bytes(b"tokens 1", "little")
NUMBER = np.dtype("<i8")
RUN = 512
#: A file is closed with the document that brings it to so many tokens.
TOKENS_PER_FILE = 1 << 24
#: Documents are read back in batches of about so many tokens.
TOKENS_PER_BATCH = 1 << 21

WRITTEN = "part int, number int, file string, tokens long"
READ = "doc_id long, start long, n_tokens long, ids binary"


def levels(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level the chunks, the packed bits that tell which ids go on, and the directory of set bits."""
    while True:
        chunks, rest = (ids & 0xFF).astype(np.uint8), ids >> 8
        goes_on = rest > 0
        packed = np.packbits(goes_on, bitorder="little")
        runs = np.add.reduceat(goes_on, np.arange(0, len(ids), RUN), dtype=NUMBER) if len(ids) else np.zeros(0, NUMBER)
        yield chunks, packed, np.cumsum(runs, dtype=NUMBER) - runs
        if not goes_on.any():
            return
        ids = rest[goes_on]


def write_token_file(out: pa.NativeFile, doc_ids: Sequence[int | None], counts: np.ndarray, ids: np.ndarray) -> None:
    """Write documents that have ``counts`` tokens each; ``ids`` holds all their tokens end to end."""
    parts = list(levels(ids))
    out.write(np.array([MAGIC, len(doc_ids), len(ids), len(parts), *(len(chunks) for chunks, _, _ in parts)], NUMBER))
    out.write(np.array([i or 0 for i in doc_ids], NUMBER))
    out.write(np.array([i is not None for i in doc_ids], np.uint8))
    out.write(np.cumsum(counts, dtype=NUMBER))
    for level in parts:
        for part in level:
            out.write(part)


class TokenFile:
    """Random access to the tokens of one file; only the header and what is asked for are read."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        magic, documents, self.tokens, depth = self.read(0, 4, NUMBER)
        if magic != MAGIC:
            raise ValueError("this is not a token file")
        sizes, at = self.read(32, depth, NUMBER), 32 + 8 * depth
        known = self.read(at + 8 * documents, documents, np.dtype(np.uint8))
        self.doc_ids = [int(i) if k else None for i, k in zip(self.read(at, documents, NUMBER), known, strict=True)]
        self.ends = self.read(at + 9 * documents, documents, NUMBER)
        at += 17 * documents
        #: For each level where its chunks, its bits and its directory begin.
        self.places = []
        for size in map(int, sizes):
            bits = at + size
            directory = bits + -(-size // 8)
            self.places.append((at, bits, directory))
            at = directory + 8 * -(-size // RUN)

    def read(self, at: int, count: int, kind: np.dtype) -> np.ndarray:
        return np.frombuffer(self.file.read_at(int(count) * kind.itemsize, int(at)), kind)

    def stretch(self, start: int, length: int, level: int = 0) -> np.ndarray:
        """The tokens (on a deeper level, their higher parts) from place ``start`` on."""
        chunks, bits, directory = self.places[level]
        values = self.read(chunks + start, length, np.dtype(np.uint8)).astype(ID_TYPE)
        first = start // RUN * RUN
        packed = self.read(bits + first // 8, -(-(start + length) // 8) - first // 8, np.dtype(np.uint8))
        goes_on = np.unpackbits(packed, bitorder="little")[: start + length - first].astype(bool)
        before, goes_on = np.count_nonzero(goes_on[: start - first]), goes_on[start - first :]
        if goes_on.any():
            place = int(self.read(directory + 8 * (first // RUN), 1, NUMBER)[0]) + int(before)
            values[goes_on] |= self.stretch(place, int(np.count_nonzero(goes_on)), level + 1) << 8
        return values

    def token(self, place: int) -> int:
        return int(self.stretch(place, 1)[0])

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, the tokens before it in the file and its own tokens."""
        first = 0
        while first < len(self.ends):
            start = int(self.ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(self.ends, start + TOKENS_PER_BATCH, "right")))
            ids, at = self.stretch(start, int(self.ends[last - 1]) - start), start
            for doc_id, end in zip(self.doc_ids[first:last], map(int, self.ends[first:last]), strict=True):
                yield doc_id, at, ids[at - start : end - start]
                at = end
            first = last


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
    id_col: str = "doc_id", text_col: str = "text", file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize every text, add ``end_id`` and write all ids in the order of document ids; returns ``WRITTEN`` rows.

    Files are named by partition, number and attempt, so a repeated task leaves files that no row names, and rows
    should be stored before they are used.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tokenizer, (store, root) = TaskContext.get(), ByteTokenizer(tokenizer_file), fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        number, waiting = 0, []

        def close() -> pa.RecordBatch:
            nonlocal number
            doc_ids, counts, ids = zip(*waiting, strict=True)
            waiting.clear()
            name = f"tokens-{task.partitionId():06d}-{number:06d}-{task.taskAttemptId()}.ids"
            counts, ids = np.concatenate(counts), np.concatenate(ids)
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                write_token_file(out, [i for some in doc_ids for i in some], counts, ids)
            number += 1
            row = {"part": task.partitionId(), "number": number - 1, "file": name, "tokens": len(ids)}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("tokens", pa.int64())]))

        for batch in batches:
            doc_ids, at = batch[0].to_pylist(), 0
            for ids, counts in tokenizer.encode(batch[1]):
                waiting.append((doc_ids[at : at + len(counts)], counts + 1, np.insert(ids, np.cumsum(counts), end_id)))
                at += len(counts)
                if sum(len(i) for _, _, i in waiting) >= file_tokens:
                    yield close()
        if waiting:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    in_order = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return in_order.mapInArrow(write, WRITTEN)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """All documents of the files that ``files`` names, as ``READ`` rows; each file's ``start`` is added to their own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as file:
                    yield from record_batches(TokenFile(file).documents(), row["start"])

    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(partitions, "file").mapInArrow(read, READ)


def record_batches(documents: Iterator[tuple[int | None, int, np.ndarray]], before: int) -> Iterator[pa.RecordBatch]:
    """Batches of whole documents, each of about ``TOKENS_PER_BATCH`` tokens."""
    doc_ids, starts, ids, tokens = [], [], [], 0

    def batch() -> pa.RecordBatch:
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()),
            "n_tokens": pa.array(map(len, ids), pa.int64()), "ids": pa.array([i.tobytes() for i in ids], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    for doc_id, start, own in documents:
        doc_ids.append(doc_id)
        starts.append(before + start)
        ids.append(own)
        tokens += len(own)
        if tokens >= TOKENS_PER_BATCH:
            yield batch()
            doc_ids, starts, ids, tokens = [], [], [], 0
    if ids:
        yield batch()


def sum_before(column: str, order: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))


def tokens_through_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
    id_col: str = "doc_id", text_col: str = "text", file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write the token ids of all documents to files in the order of document ids, and read them back.

    Returns ``doc_id``, ``start`` (the tokens of all documents before it), ``n_tokens`` and ``ids`` (little-endian
    32-bit), one row per input row. ``end_id`` closes every document, so a null or empty text is that one token. A null
    id comes before all others; rows that share an id are ordered by a hash of their text. Ids must fit 64-bit
    integers. An empty table gives an empty result; other columns are ignored. ``folder`` keeps the files; by default
    they lie in a fresh folder of the session's shared storage. A file ends once it holds ``file_tokens`` tokens. The tokenizer must be a byte-level one that splits
    words at spaces, and its file must be readable on every executor.
    """
    folder = folder or new_workspace(docs.sparkSession, "token-files")
    files = stored(write_token_files(docs, folder, tokenizer_file, end_id, id_col, text_col, file_tokens), "token-file-list")
    # One row for each partition is all that meets in one task.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    parts = parts.select("part", sum_before("part_tokens", W.orderBy("part")).alias("before_part"))
    placed = files.withColumn("before_file", sum_before("tokens", W.partitionBy("part").orderBy("number"))).join(parts, "part")
    return read_token_files(placed.select("file", (F.col("before_part") + F.col("before_file")).alias("start")), folder)
