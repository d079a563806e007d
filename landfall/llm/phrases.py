"""Phrases whose words occur together more often than apart, with exact counts for corpora of any size.

Phrases are counted level by level: all words first, then pairs, then longer phrases. A phrase can only be frequent if
the two phrases one word shorter inside it are, so each level skips what the level before rules out. That is looked up
in a bitmap of fixed size; two phrases that share a bit cost time and never change a count.

Each task counts in a trie. It is shallow: phrases share hash tables, and a table that grows too large bursts into
several at word boundaries. When all tables together reach a limit the largest ones, whole subtrees, are handed on as
sorted runs and emptied. Spark deals the runs by their first word, each word over several partitions because some begin
very many phrases, and equal phrases of all runs meet in one pass over each sorted partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.llm.storage import stored
from landfall.llm.word_arrays import byte_table, cut_words

BREAK = "\n"
PHRASE_BYTES = byte_table("\t", dict.fromkeys(".,;:!?\n\v\f\r", BREAK))
UNKNOWN_LANGUAGE = "und"
TEXTS_AT_ONCE = 1000
#: Bits of a phrase's key that number one word, and so the longest phrases that fit 63 bits.
WORD_BITS, LONGEST = 21, 3
#: A table bursts into so many when it exceeds the first size; tables are emptied when all together exceed the second.
BURST_INTO, BURST, ENTRIES = 16, 200_000, 2_000_000
#: Bits of the map of frequent phrases: 16 MB.
MAP_BITS = 27
CHUNK_BITS = 15
#: Into so many parts the phrases that share a first word are dealt.
PREFIX_PARTS = 64
#: Into so many parts the phrases of a language are dealt to find its first ones.
SHARES = 64
RUN = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("count", pa.int64())])
COUNTED = "lang string, phrase string, count long"


class PhraseTrie:
    """Counts of phrases, given as keys in which the number of the first word comes first."""

    def __init__(self) -> None:
        self.bounds: list[int] = []
        self.tables: list[Counter] = [Counter()]

    def add(self, keys: np.ndarray) -> None:
        """Count every key once for each time it occurs."""
        keys = np.sort(keys)
        for n, some in reversed(list(enumerate(np.split(keys, np.searchsorted(keys, self.bounds))))):
            self.tables[n].update(some.tolist())
            if len(self.tables[n]) > BURST:
                self.burst(n)

    def burst(self, n: int) -> None:
        """Cut table ``n`` into parts of like size, between two first words or else between two words further on."""
        keys, counts = entries(self.tables[n])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        cuts: set[int] = set()
        for middle in keys[len(keys) * np.arange(1, BURST_INTO) // BURST_INTO].tolist():
            cuts.add(next(c for level in range(LONGEST - 1, -1, -1) if (c := middle >> level * WORD_BITS << level * WORD_BITS) > keys[0]))
        bounds = sorted(cuts)
        places = np.searchsorted(keys, bounds)
        self.tables[n : n + 1] = [Counter(dict(zip(*(part.tolist() for part in parts), strict=True))) for parts in zip(np.split(keys, places), np.split(counts, places), strict=True)]
        self.bounds[n:n] = bounds

    def take(self, left: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty the largest tables, with their keys and counts, until at most ``left`` entries are held."""
        held = sum(map(len, self.tables))
        for n in sorted(range(len(self.tables)), key=lambda n: -len(self.tables[n])):
            if held <= left or not self.tables[n]:
                return
            table, self.tables[n] = self.tables[n], Counter()
            held -= len(table)
            yield entries(table)


def entries(table: Counter) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(table, np.int64, len(table)), np.fromiter(table.values(), np.int64, len(table))


class PhraseCounter:
    """Counts the phrases of ``size`` words in one task; ``frequent`` maps the phrases one word shorter that may occur in them.

    With the single words, the empty phrase of a language counts all its words.
    """

    def __init__(self, size: int, frequent: np.ndarray | None):
        self.size, self.frequent, self.totals = size, frequent, Counter()
        self.restart()

    def restart(self) -> None:
        self.trie = PhraseTrie()
        self.numbers: dict[str, dict[str, int]] = {}
        self.words: list[tuple[str, str]] = []
        self.hashes = np.zeros(0, np.uint64)

    def number(self, lang: str, words: list[str]) -> np.ndarray:
        known = self.numbers.setdefault(lang, {})
        new = [w for w in words if w not in known]
        known.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
        self.words += [(lang, w) for w in new]
        self.hashes = np.append(self.hashes, np.array([xxhash.xxh64_intdigest(f"{lang} {w}", 42) for w in new], np.uint64))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def add(self, lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words = cut_words(texts, PHRASE_BYTES, alone=BREAK)
        if len(self.words) + len(words.different) >= 1 << WORD_BITS:
            yield from self.runs(0)
            self.restart()
        numbers = self.number(lang, words.different.to_pylist())[words.codes]
        breaks = pc.equal(words.different, BREAK).to_numpy(zero_copy_only=False)[words.codes]
        is_word = ~breaks & pc.not_equal(words.different, "").to_numpy(zero_copy_only=False)[words.codes]
        self.totals[lang] += int(is_word.sum())
        breaks[words.first[:-1]] = True
        piece, numbers = np.cumsum(breaks)[is_word], numbers[is_word]
        whole = piece[self.size - 1 :] == piece[: len(piece) - self.size + 1]
        parts = [numbers[n : len(numbers) - self.size + 1 + n] for n in range(self.size)] if len(whole) else [numbers[:0]] * self.size
        for shorter in (parts[:-1], parts[1:]) if self.frequent is not None else ():
            place = phrase_hash([self.hashes[p] for p in shorter]) & np.uint64((1 << MAP_BITS) - 1)
            whole = whole & (self.frequent[place >> np.uint64(3)] >> (place & np.uint64(7)) & 1).astype(bool)
        self.trie.add(reduce(lambda key, part: key << WORD_BITS | part, [p[whole] for p in parts]))
        if sum(map(len, self.trie.tables)) > ENTRIES:
            yield from self.runs(ENTRIES // 2)

    def runs(self, left: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest subtrees."""
        langs, words = (pa.array(column, pa.string()) for column in (zip(*self.words, strict=True) if self.words else ([], [])))
        for keys, counts in self.trie.take(left):
            numbers = [pa.array(keys >> n * WORD_BITS & (1 << WORD_BITS) - 1) for n in range(self.size - 1, -1, -1)]
            phrases = pc.binary_join_element_wise(*(words.take(n) for n in numbers), " ")
            run = pa.table([langs.take(numbers[0]), phrases, pa.array(counts)], schema=RUN)
            yield from run.sort_by([("phrase", "ascending"), ("lang", "ascending")]).to_batches()


    def rest(self) -> Iterator[pa.RecordBatch]:
        """All that is left, and the totals."""
        yield from self.runs(0)
        if self.size == 1:
            yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": "", "count": n} for lang, n in self.totals.items()], RUN)


def phrase_hash(words: list[np.ndarray]) -> np.ndarray:
    return reduce(lambda so_far, word: so_far << np.uint64(1) ^ word, words)


def phrase_hash_column(lang: Column, phrase: Column) -> Column:
    """``phrase_hash`` of a phrase in Spark."""
    hashes = F.transform(F.split(phrase, " "), lambda word: F.xxhash64(F.concat(lang, F.lit(" "), word)))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda so_far, word: F.shiftleft(so_far, 1).bitwiseXOR(word))


def count_runs(docs: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """Sorted runs of phrase counts; ``docs`` has ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(size, frequent)
        for batch in batches:
            for lang in pc.unique(batch[0]).to_pylist():
                texts = batch[1].filter(pc.equal(batch[0], lang))
                for at in range(0, len(texts), TEXTS_AT_ONCE):
                    yield from counter.add(lang, texts.slice(at, TEXTS_AT_ONCE))
        yield from counter.rest()

    return docs.mapInArrow(count, COUNTED)


def merge_runs(runs: DataFrame, least: int) -> DataFrame:
    """The sums of equal phrases that reach ``least``, from one pass over each sorted partition."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = RUN.empty_table()
        for batch in batches:
            table = pa.concat_tables([last, pa.Table.from_batches([batch]).cast(RUN)]).combine_chunks()
            if not len(table):
                continue
            same = [pc.equal(table[c][1:], table[c][:-1]).to_numpy() for c in ("lang", "phrase")]
            first = np.flatnonzero(np.append(True, ~(same[0] & same[1])))
            sums = pa.array(np.add.reduceat(table["count"].to_numpy(), first))
            merged = table.take(pa.array(first)).set_column(2, "count", sums)
            last, merged = merged[-1:], merged[:-1]
            yield from merged.filter(pc.greater_equal(merged["count"], least)).to_batches()
        yield from last.filter(pc.greater_equal(last["count"], least)).to_batches()

    # Phrases differ early and languages hardly ever, so this order is the quick one to compare by.
    prefix, part = F.substring_index("phrase", " ", 1), F.pmod(F.xxhash64("phrase"), F.lit(PREFIX_PARTS))
    return runs.repartition(prefix, part).sortWithinPartitions("phrase", "lang").mapInArrow(merge, COUNTED)


def frequent_map(phrases: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds the hash of every phrase."""
    place = phrase_hash_column(F.col("lang"), F.col("phrase")).bitwiseAND((1 << MAP_BITS) - 1)
    chunks = phrases.groupBy(F.shiftright(place, CHUNK_BITS).alias("chunk")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << CHUNK_BITS) - 1)).alias("bits")
    )
    size = 1 << CHUNK_BITS - 3
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for chunk, some in chunks.collect():
        bits[chunk * size : (chunk + 1) * size] = np.frombuffer(some, np.uint8)
    return bits


def words_of(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(
    docs: DataFrame, least: int = 10, longest: int = LONGEST, best: int = 2000, inside_percent: int = 50,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, by language.

    A phrase occurring ``a`` >= ``least`` times is cut in two; ``l`` and ``r`` count its parts, and ``score`` is a
    million times a*a / (l*r) at the worst cut (the first of equal ones), rounded down. A phrase inside a longer one
    that reaches ``inside_percent`` of its count is dropped. Returns the first ``best`` phrases of each language by
    score, count and text: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``. Words are parted by spaces and tabs, phrases also by ``.,;:!?`` and line ends; only A-Z are lower-cased.
    A null language is ``und``, a null text is empty, repeated rows count again, and an empty table gives an empty
    result. Other columns are ignored.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases can have 2 to {LONGEST} words")
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    levels, frequent = [], None
    for size in range(1, longest + 1):
        levels.append(stored(merge_runs(count_runs(texts, size, frequent), least), f"frequent-phrases-{size}"))
        frequent = frequent_map(levels[-1]) if size < longest else None
    totals = levels[0].filter("phrase = ''").select("lang", F.col("count").alias("n"))
    counts = reduce(DataFrame.union, levels)
    phrases = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).filter("size > 1")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", words_of(1, F.col("cut"))).withColumn("right", words_of(F.col("cut") + 1, F.col("size")))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in ("count", "l", "r"))
    cuts = cuts.withColumn("above", F.lit(1_000_000).cast("decimal(7,0)") * (a * a)).withColumn("below", left * right)
    scored = cuts.withColumn("score", F.expr("above div below"))
    worst = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "count", "l", "r")).alias("worst"))

    longer = phrases.filter("size > 2").withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)))
    longer = longer.select("lang", words_of(F.col("first"), F.col("part_size")).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = worst.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("worst.count"))
    )
    columns = "lang", "phrase", F.col("worst.count").alias("a"), "worst.l", "worst.r", "worst.score"
    ranked = kept.select(*columns)
    # The first phrases of many small shares of a language, then of these, so no task sorts a whole language.
    for share in (F.pmod(F.xxhash64("phrase"), F.lit(SHARES)), F.lit(0)):
        order = W.partitionBy("lang", share).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
