"""BPE against the tokenizers library, and packing under its capacities."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, packing

TEXTS = [None, "", "Hello  world's\n\n end", "é中文🙂\x00\x1c", "<|endoftext|>x", "ab" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_round_trip(docs, ids):
    rows = {r.id: r for r in bpe.decode_ids(bpe.encode_texts(docs)).collect()}
    for i, text in enumerate(TEXTS):
        assert list(rows[i].ids) == ids[i] and rows[i].text == (text or "")


def test_packed_sequences_hold_every_token(docs, ids):
    packed = packing.pack(packing.token_pieces(docs, keep_ids=True)).toPandas()
    for i, own in packed.sort_values("piece").groupby("doc_id"):
        assert np.concatenate(list(own.ids)).tolist() == [*ids[i], 2]
        assert (own.length[1:] == 1024).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert packing.pack(packing.token_pieces(docs.where(F.lit(False)))).count() == 0


def test_best_fit_keeps_every_capacity():
    lengths = np.sort(np.random.default_rng(0).integers(1, 75, 500))[::-1]
    limits = packing.Capacity(tokens=100, documents=3, attention=6000)
    places, _ = packing.best_fit(lengths, limits)
    assert np.bincount(places, lengths).max() <= 100
    assert np.bincount(places).max() <= 3
    assert np.bincount(places, lengths ** 2.0).max() <= 6000
