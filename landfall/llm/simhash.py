"""Near-duplicates by SimHash fingerprints, found through fuzzy keys from a Golay code.

The binary Golay code of length 23 puts every word within three bits of exactly one codeword. A word three bits
away lies four bits from five further codewords; taking those as well gives one or six codewords per word, and
any two words that differ in at most two bits have one in common. A 64-bit fingerprint is cut into three
segments. If two fingerprints differ in at most four bits, then either some segment is equal and another differs
in at most two bits, or every segment differs in at most two. So keys made of an equal segment and a codeword of
another, and keys made of one codeword from each segment, bring all such pairs together. Sorted by key,
fingerprints with a common key stand side by side and their true distance is checked there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landfall.llm.components import connected_components
from landfall.llm.storage import stored

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4

CODE_BITS, CHECK_BITS = 23, 11
#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: First bit and number of bits of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
KEY_BITS = 40
ROWS_AT_ONCE = 1 << 16
#: Up to this many fingerprints under one key are compared in step, more by growing groups.
SHORT_RUN = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority vote, bit by bit, of the hashes of all word shingles of ``text``; zero without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    shingles = [joined[a:b] for a, b in zip((ends - lengths).tolist(), ends[size - 1 :].tolist(), strict=False)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), ROWS_AT_ONCE):
        some = hashes[first : first + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def remainder(word: int) -> int:
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each 12-bit half word, and for each remainder the errors that lead to its codewords.

    A remainder whose nearest codeword is closer than three bits has that one alone, repeated to fill the row.
    """
    half = np.array([[remainder(i << shift) for i in range(1 << 12)] for shift in (0, 12)])
    near: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(CODE_BITS), weight):
            error = sum(1 << b for b in bits)
            found = near.setdefault(remainder(error), [])
            if weight < 4 or found[0].bit_count() == 3:
                found.append(error)
    errors = np.array([(e * 6)[:6] if len(e) == 1 else e for _, e in sorted(near.items())])
    return half, errors


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 23-bit word the numbers of its codewords, six a row, and a mask of those that count."""
    half, errors = golay_tables()
    rows = errors[half[0][words & 0xFFF] ^ half[1][words >> 12]]
    several = rows[:, :1] != rows[:, 1:2]
    return (words[:, None] ^ rows) >> CHECK_BITS, np.hstack([np.ones_like(several), np.repeat(several, 5, axis=1)])


def fuzzy_keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays: positions in ``prints`` and a key for each. Close fingerprints share a key."""
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    coded = [codewords(p) for p in parts]
    kind = 0
    for same, other in permutations(range(len(parts)), 2):
        numbers, counts = coded[other]
        at, column = np.nonzero(counts)
        yield at, (kind << KEY_BITS) | (parts[same][at] << 12) | numbers[at, column]
        kind += 1
    for columns in product(range(6), repeat=len(parts)):
        at = np.nonzero(np.logical_and.reduce([c[1][:, i] for c, i in zip(coded, columns, strict=True)]))[0]
        a, b, c = (numbers[at, i] for (numbers, _), i in zip(coded, columns, strict=True))
        yield at, (kind << KEY_BITS) | (a << 24) | (b << 12) | c


def link_runs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal keys; ``keys`` is sorted. Chains of links join all that are close.

    Short runs are compared pair by pair. In a long run, a group grows from one fingerprint to all that it reaches
    and these leave the run, so that a large group of near copies gives one link for each and not one for each pair.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for step in range(1, min(SHORT_RUN, int(sizes.max(initial=1)))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & short[:-step])
        if not len(at):
            break
        a, b = prints[at], prints[at + step]
        close = np.bitwise_count(a ^ b) <= max_bits
        found.append((a[close], b[close]))
    for first, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN], strict=True):
        left = np.unique(prints[first : first + size])
        reached: list[int] = []
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            one = reached.pop()
            close = np.bitwise_count(left ^ one) <= max_bits
            near, left = left[close], left[~close]
            found.append((np.full(len(near), one, np.uint64), near))
            reached.extend(near)
    a, b = map(np.concatenate, zip(*found, strict=True))
    return np.minimum(a, b), np.maximum(a, b)


def text_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py() or "", shingle_words) for t in batch[1]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(values.view(np.int64))], ["doc_id", "print"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(prints, f"doc_id {id_type}, print long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints of ``prints`` at ``max_bits`` differing bits or fewer.

    Not every close pair has a link of its own, but its ends are always connected. ``max_bits`` is 4 at most.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"keys find fingerprints that differ in up to {MAX_BITS} bits, not {max_bits}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[0].to_numpy(zero_copy_only=False).view(np.uint64)
            for first in range(0, len(values), ROWS_AT_ONCE // 8):
                some = values[first : first + ROWS_AT_ONCE // 8]
                for at, keys in fuzzy_keys(some):
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[at].view(np.int64))], ["key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            ends = np.unique(np.stack(link_runs(keys, prints, max_bits)), axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])

        waiting = []
        for batch in batches:
            waiting.append((batch[0].to_numpy(), batch[1].to_numpy().view(np.uint64)))
            if waiting[-1][0][-1] != waiting[0][0][0]:
                keys, prints = map(np.concatenate, zip(*waiting, strict=True))
                whole = np.searchsorted(keys, keys[-1])
                yield links(keys[:whole], prints[:whole])
                waiting = [(keys[whole:], prints[whole:])]
        if waiting:
            yield links(*map(np.concatenate, zip(*waiting, strict=True)))

    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("print").distinct().repartition(partitions)
    keys = distinct.mapInArrow(keyed, "key long, print long").repartition(partitions, "key")
    return keys.sortWithinPartitions("key").mapInArrow(linked, "a long, b long").distinct()


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id of the group,
    one row per input row. Letters A to Z are lower-cased and words are what stands between ASCII white space; a
    text of fewer words than a shingle is one shingle. A null text counts as empty; texts without words have
    fingerprint zero and are grouped like any other. Null ids are passed over when the smallest id is taken, and
    repeated rows fall into the same group. An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(text_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "print")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).join(roots, "print", "left")
    first = stored(first.withColumn("root", F.coalesce("root", "print")), "fingerprint-roots")
    smallest = stored(first.groupBy("root").agg(F.min("first_id").alias("component_id")), "group-ids")
    groups = stored(first.join(smallest, "root").select("print", "component_id"), "fingerprint-groups")
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The documents of ``docs``, all columns, with only one row of each group of near copies.

    The row with the smallest id stays; where different texts share that id, the one with the smallest digest.
    Rows without an id can't be told apart and all stay.
    """
    text = F.col(text_col)
    key = F.struct(F.col(id_col).alias("id"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("text_sha256"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select(row.alias("row"), F.when(F.col(id_col).isNotNull(), key).alias("key"), text.alias("text"))
    first = near_copies(keyed, shingle_words, max_bits, "key", "text").filter("doc_id = component_id")
    kept = keyed.join(first.select(F.col("doc_id").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*").unionByName(docs.filter(F.col(id_col).isNull()))
