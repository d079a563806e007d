"""Packing, encoding and the two classifiers. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import queries
from landfall.llm.packing import harmonic_cuts, pack_documents
from landfall.llm.quality import fit_quality, quality
from landfall.llm.sentencepiece_bpe import encode_and_decode
from landfall.llm.toxicity import fit_toxicity, toxicity

ODD = ["", None, " ", "  two  spaces ", "line\nbreak\r\n\ttab", "Été, straße İ!", "漢字 🙂 e\u0301", "it's we're 123", "a" * 3000, "<|endoftext|> x▁y", "word... (word) ***", "a×b", "2 ×, 3", "x÷y"]
SCHEMA = "doc_id long, text string, ids int, start string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [*ODD, *(" ".join(rng.choice(["The", "thing", "Über", "no.", "x1"]) for _ in range(rng.randrange(9000))) for _ in range(25))]
    return spark.createDataFrame([(None if i == 3 else i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def test_packing_gives_every_token_once(spark, docs):
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, 2).collect()
    whole, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        whole.setdefault(p.doc_id, []).append((p.start, p.ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc in docs.collect():
        parts = sorted(whole[doc.doc_id])
        ids = np.frombuffer(b"".join(i for _, i, _ in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert {n for _, _, n in parts} == {len(ids)}
    padding = total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
        total += end
        padding += 0 if end.bit_count() == 1 else 4096 - end
    assert padding < 0.04 * total
    assert pack_documents(docs.limit(0), path, 2).count() == 0


def test_harmonic_cuts_fit_their_class():
    for tokens in range(1, 9000):
        cuts = list(harmonic_cuts(tokens))
        assert sum(n for n, _ in cuts) == tokens and all(n * share <= 4096 for n, share in cuts)


def test_encoding_matches_the_library(docs):
    path = queries.tokenizer_file(queries.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: (r.ids, r.decoded) for r in encode_and_decode(docs, path).collect()}
    for doc in docs.collect():
        ids = library.encode(doc.text or "")
        assert found[doc.doc_id] == (ids, library.decode(ids))


@pytest.mark.parametrize(("fit", "score", "label", "least"), [(fit_toxicity, toxicity, "toxic", 0.85), (fit_quality, quality, "quality", 0.98)])
def test_classifiers_on_held_out_documents(spark, fit, score, label, least):
    store = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{store}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels)
    held = labels.join(docs, "doc_id").select("doc_id", label, score(model, F.col("text")).alias("score")).collect()
    held = [(r[1], r.score) for r in held if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    good, bad = ([s for y, s in held if y == k] for k in (1, 0))
    threshold = {"toxic": 0.5, "quality": 0.3}[label]
    assert np.mean(np.array(good) >= threshold) > least
    assert np.mean(np.array(bad) < threshold) > 0.98


@pytest.mark.parametrize(("fit", "score", "label", "expected"), [(fit_toxicity, toxicity, "toxic", 0.0), (fit_quality, quality, "quality", 0.5)])
def test_without_labels_all_texts_score_alike(spark, docs, fit, score, label, expected):
    model = fit(docs, spark.createDataFrame([(1, None)], f"doc_id long, {label} int"))
    assert {r.score for r in docs.select(score(model, F.col("text")).alias("score")).collect()} == {expected}
