"""Token shards and packed sequences against the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from zonecast.llm import curve_packing, wavelet_tokens
from zonecast.llm.token_ids import VOCABULARY, WordEncoder

TEXTS = [
    None,
    "",
    "  ",
    "Hello, WORLD... it's I'm ok.",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "x\x1cy z",
    "ΑΣ ΣΑΣ. é cafÉ, 12,5 3.",
    "日本語 text。 ok İstanbul",
    "...,. .,",
    "ñ é, x\xa0y",
    "long words, " * 3000,
    "Hello, WORLD... it's I'm ok.",
]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture()
def docs(spark):
    rows = [(100 - i, t, "kept out") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_word_encoder_equals_whole_texts(plain):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for _ in range(2):
        ids, counts = encoder.encode(TEXTS)
        assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [plain(t) for t in TEXTS]


def test_wavelet_matrix_queries():
    ids = np.random.default_rng(0).integers(0, 50, 3000)
    matrix = wavelet_tokens.WaveletMatrix.of(ids)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    assert matrix.count(7) == (ids == 7).sum() and matrix.count(7, 500) == (ids[:500] == 7).sum()
    assert matrix.locate(7, 11) == np.flatnonzero(ids == 7)[11]
    assert matrix.count(1 << 20) == 0
    with pytest.raises(IndexError):
        matrix.locate(7, 10_000)


def test_shards_read_back(spark, docs, plain, scratch):
    wavelet_tokens.write_shards(docs, f"{scratch}/shards", end_id=2)
    start = 0
    for row in sorted(wavelet_tokens.read_documents(spark, f"{scratch}/shards").collect()):
        ids = [*plain(TEXTS[100 - row["doc_id"]]), 2]
        assert tuple(row) == (row["doc_id"], start, len(ids), checksum(ids))
        start += len(ids)
    wavelet_tokens.write_shards(docs.limit(0), f"{scratch}/empty", end_id=2)
    assert wavelet_tokens.read_documents(spark, f"{scratch}/empty").count() == 0


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (4, 2)):
        points = np.array(list(product(range(1 << bits), repeat=dimensions)))
        places = curve_packing.hilbert_places(points, bits)
        assert sorted(places) == list(range(len(points)))
        assert np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1).max() == 1


def test_every_id_is_packed_once(docs, plain):
    pieces = curve_packing.pack_along_curve(docs, length=64, end_id=1).collect()
    sequences, covered = defaultdict(list), Counter()
    for p in pieces:
        ids = [*plain(TEXTS[100 - p["doc_id"]]), 1]
        assert p["doc_tokens"] == len(ids)
        assert p["ids_crc32"] == checksum(ids[p["start"] : p["start"] + p["length"]])
        covered[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert covered == {100 - i: len(plain(t)) + 1 for i, t in enumerate(TEXTS)}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 64 and total & (total - 1) == 0
    assert curve_packing.pack_along_curve(docs.limit(0), length=64, end_id=1).count() == 0


def test_workers_forget_words_when_asked(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)

    def kept(batches):
        from zonecast.llm.token_ids import word_encoder

        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([word_encoder.cache_info().currsize])], ["encoders"])

    whole = curve_packing.pack_along_curve(docs, length=64, end_id=1).collect()
    forgetful = curve_packing.pack_along_curve(docs, length=64, end_id=1, keep_words=False).collect()
    assert sorted(forgetful) == sorted(whole)
    # Only a task that encodes clears its worker, so at least one of them is empty now.
    found = spark.range(0, 16, 1, 16).mapInArrow(kept, "encoders long").collect()
    assert 0 in [r["encoders"] for r in found]
