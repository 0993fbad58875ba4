"""Shared-chunk encoding against the tokenizer library, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm.chunk_encoding import chunk_starts, decode_ids, encode_documents, encoded_documents
from encore.llm.tokens import vocabulary_path


@pytest.fixture(scope="module")
def texts():
    """Passages that texts share at other places, cut within words, beside odd texts."""
    rng = random.Random(2)
    words = ["ka", "lo ", "mi\n", "Ten ", "é", " ru", "  ", "don't ", "漢字", "12", "!? ", "\t", " x"]
    make = lambda n: "".join(rng.choice(words) for _ in range(n))
    shared = [make(150) for _ in range(4)]
    out = [make(rng.randint(0, 80)) + rng.choice(shared) + make(rng.randint(0, 80)) + rng.choice(shared) for _ in range(60)]
    out += [out[0], out[0], "", "", None, None, " ", "a", "漢字" * 3000, "a" * 9000, "ab " * 5000, " " * 4000 + "end"]
    return [*out, "one<|endoftext|>two <|endoftext|> three" * 40, make(60_000)]


@pytest.mark.parametrize("average", [64, 512])
def test_ids_equal_those_of_the_whole_text(spark, texts, average):
    docs = spark.createDataFrame([(i if i % 9 else None, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    members, ids = encode_documents(docs.repartition(5), average=average)
    found = members.join(decode_ids(ids), ["text1", "text2"]).collect()
    whole = Tokenizer.from_file(vocabulary_path())
    expected = [(i if i % 9 else None, t or "", whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r["doc_id"], r["text"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found), key=order) == sorted(expected, key=order)
    assert ids.count() == len({t or "" for t in texts})


def test_equal_passages_are_cut_alike():
    data = np.random.default_rng(1).integers(97, 123, 40_000, dtype=np.uint8)
    moved = np.concatenate([data[:777] ^ 1, data])
    first, second = (set(np.array(chunk_starts(d, np.array([0, len(d)]), 256)[0]) - shift) for d, shift in ((data, 0), (moved, 777)))
    assert len(first & second) > 0.9 * len(first) > 50


def test_empty_table(spark):
    members, ids = encode_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert members.count() == ids.count() == 0


def test_one_row_for_each_document(spark, odd):
    found = encoded_documents(spark, odd)
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
