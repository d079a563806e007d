"""Token files against the tokenizer itself. All texts are made up for the tests."""

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landfall.llm import queries
from landfall.llm.byte_tokens import ByteTokenizer
from landfall.llm.token_files import TokenFile, tokens_through_files, write_token_file

TOKENIZER = queries.tokenizer_file(queries.BYTE_TOKENIZER)


def test_bulk_encoding_is_the_tokenizers_own():
    parts = ["a", "b ", "  ", "\n", "\t", "'s", "É", "1", ".", "<|endoftext|>", " ", "\0", "\x1c", "\x85", "漢", "word ", "🙂", "é", "×"]
    rng, whole = random.Random(3), Tokenizer.from_file(TOKENIZER)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(20_000)] + ["x" * 50_000, None]
    found = [i for ids, counts in ByteTokenizer(TOKENIZER).encode(pa.array(texts)) for i in np.split(ids, np.cumsum(counts)[:-1])]
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_any_token_is_read_alone(size):
    rng = np.random.default_rng(size)
    ids = np.where(rng.random(size) < 0.5, rng.integers(0, 256, size), rng.integers(0, 2**32, size)).astype("<u4")
    counts, out = np.array([size // 3, 0, size - size // 3]), io.BytesIO()
    write_token_file(pa.PythonFile(out), [7, None, -1], counts, ids)
    file = TokenFile(pa.BufferReader(out.getvalue()))
    assert [file.token(i) for i in range(0, size, 7)] == ids[::7].tolist()
    assert [(d, s, i.tolist()) for d, s, i in file.documents()] == [
        (7, 0, ids[: counts[0]].tolist()), (None, counts[0], []), (-1, counts[0], ids[counts[0] :].tolist())
    ]


def test_documents_come_back_in_order(spark, tmp_path):
    rng, whole = random.Random(4), Tokenizer.from_file(TOKENIZER)
    texts = {i: rng.choice(["", "one two", "  x\n\n y ", "né " * rng.randrange(90)]) for i in rng.sample(range(-50, 5000), 2500)}
    texts[9999] = None
    docs = spark.createDataFrame([(t, i, 1, "x") for i, t in texts.items()], "text string, doc_id long, ids int, part string")
    found = {r.doc_id: r for r in tokens_through_files(docs, TOKENIZER, 2, str(tmp_path), file_tokens=1000).collect()}
    assert len(list(tmp_path.iterdir())) >= 3
    start = 0
    for doc_id in sorted(texts):
        ids = [*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert not found


def test_odd_tables(spark):
    rows = [(None, "a b"), (None, None), (3, "c"), (3, "c"), (3, "d")]
    found = tokens_through_files(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, 2).collect()
    assert sorted((r.doc_id is None, r.n_tokens) for r in found) == [(False, 2)] * 3 + [(True, 1), (True, 3)]
    assert sorted(r.start for r in found) in ([0, 1, 4, 6, 8], [0, 3, 4, 6, 8])
    assert tokens_through_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 2).collect() == []


def test_query_columns(spark, odd_store):
    docs = spark.read.parquet(f"{odd_store}/documents.parquet").collect()
    whole = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc in docs:
        ids = np.array([*whole.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((str(doc.doc_id), len(ids), zlib.crc32(ids.tobytes())))
    found = queries.documents_in_token_files(spark, odd_store)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found.collect()) == sorted(expected)
