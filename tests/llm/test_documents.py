"""Document operators against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from encore.llm import compression, decontamination, language, line_dedup, near_duplicates, packing, quality, sharding, tokens, training_order
from encore.session import new_folder

SCHEMA = "doc_id long, text string, lang string, shard string"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ka", "lo", "mi", "Ten", "é", "ru"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts with near copies, repeated lines, nulls, blanks and a very long one."""
    rng, out = random.Random(4), []
    for i in range(40):
        words = _words(rng, rng.randint(3, 120))
        out.append("\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12)))
    out += [out[5], out[5] + " end", out[7].replace("ka", "kar", 1), out[9].replace(" ", "  ", 1), "", " \n ", None, None, "one", "ONE"]
    out.append(" ".join(_words(rng, 30_000)))
    return [(i, t, None, "x") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").sortWithinPartitions("doc_id").checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokens(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        w = _tokens(text)
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = near_duplicates.near_duplicate_groups(docs, n=4, percent=85, block=3).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(sets[i]), group[i]) for i in range(len(rows))]
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_meet_by_few_keys(spark):
    """Texts that share common phrases, but are not similar, do not meet. The texts are made up for the test."""
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 63, 300, np.uint64) << np.uint64(1)) for _ in range(200)]
    shared = np.unique(rng.integers(0, 1 << 63, 60, np.uint64) << np.uint64(1))
    keys = near_duplicates.RangeKeys(85)
    found = [keys(s, len(s)) for s in (np.union1d(s, rng.choice(shared, 20, replace=False)) for s in sets)]
    assert all(suffice for _, suffice in found)
    common = sum(len(k) for k, _ in found) - len(np.unique(np.concatenate([k for k, _ in found])))
    assert common < len(sets) / 10  # a shared phrase alone in its range, in both texts
    for s in sets:
        edited = np.union1d(s[24:], rng.integers(0, 1 << 63, 20, np.uint64))
        assert 100 * len(np.intersect1d(s, edited)) >= 85 * len(np.union1d(s, edited))
        assert len(np.intersect1d(keys(s, len(s))[0], keys(edited, len(edited))[0]))


def test_lines_stay_where_they_stand_first(docs, rows, empty):
    def near(a: str, b: str) -> bool:
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[i:] == b[i:] or a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]

    seen, expected = [], {}
    for i, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            repeated = len(line) >= 20 and any(near(line, s) for s in seen)
            kept += [] if repeated else [line]
            seen += [line] if len(line) >= 20 else []
        expected[i] = None if text is None else "\n".join(kept)
    found = line_dedup.remove_repeated_lines(docs)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected
    assert found.columns == [*docs.columns, "removed_lines"]
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_passages_are_found_copied_or_edited(spark, rows, empty):
    rng = random.Random(9)
    item, other = _words(rng, 40), _words(rng, 40)
    edited = [w if i % 8 else "changed" for i, w in enumerate(item)]
    texts = [" ".join(_words(rng, 50) + item), " ".join(edited + _words(rng, 9)), " ".join(_words(rng, 300)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "too short")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 7), (1, 7)}
    assert {r["doc_id"]: r["score"] for r in found}[0] == 1.0
    assert decontamination.find_benchmark_passages(empty, items).count() == 0


def test_common_words_of_an_item_find_its_edited_copy(spark):
    """Only the item's opening, which many documents share, is left unchanged in the copy."""
    rng = random.Random(5)
    item = [f"w{i}" for i in range(40)]
    copy = item[:18] + [w if i % 4 else "changed" for i, w in enumerate(item[18:])]
    texts = [" ".join(item[:18] + _words(rng, 30)) for _ in range(150)] + [" ".join(_words(rng, 30) + copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(150, 7)]


def test_ids_equal_the_tokenizers_library():
    texts = ["a  b\n\n c \t d", "x  y 　 z", "don't <|endoftext|> now", "é è\u0085 f", " lead", "trail  ", "", None, "123 ... \U0001f600 ok"]
    path = tokens.vocabulary_path()
    ids, firsts = tokens.word_tokenizer(path).encode(pa.array(texts))
    exact = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert ids[firsts[i] : firsts[i + 1]].tolist() == exact.encode(text or "", add_special_tokens=False).ids


def test_packing_and_training_order_round_trip(spark, docs, rows, empty):
    exact = Tokenizer.from_file(tokens.vocabulary_path())
    ids = {i: exact.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in rows}
    pieces = packing.pack_documents(docs, capacity=64, block=5000).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids[i]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert packing.pack_documents(empty).count() == 0

    folder = new_folder(spark, "order")
    total = training_order.write_training_order(docs, folder, length=32, per_shard=50, key=3)
    read = training_order.read_training_order(spark, folder, length=32, per_shard=50).toPandas()
    assert sorted(read["slot"]) == list(range(total))
    for r in read.itertuples():
        own = ids[r.doc_id][r.start :][:32]
        assert np.frombuffer(r.ids, "<u2")[: len(own)].tolist() == own
    assert sorted(training_order.permute(np.arange(1000), 1000, 8)) == list(range(1000))


def test_shards_are_even_and_numbered(spark, empty):
    rows = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("same"), (F.col("id") % 50).alias("size"))
    found = sharding.shard_by_size(rows, F.col("size"), F.col("same"), F.col("id"), shards=7, cell_bytes=3000).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 100
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])
    assert sharding.shard_by_size(empty, F.length("text"), F.col("text"), F.col("doc_id")).count() == 0


def test_word_baseline_and_byte_model(docs, rows):
    counts = Counter(w for i, t, *_ in rows if i % 2 for w in [*_tokens(t), None])
    total = sum(counts.values())
    for r in compression.score_texts(docs, F.col("doc_id") % 2 == 1).collect():
        own = [*_tokens(rows[r["doc_id"]][1]), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(counts[w] > 0 for w in own) and r["train_tokens"] == total
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and -math.inf < r["score"] < 0


def test_every_context_predicts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=4000)) for _ in range(40)]  # about 150,000 contexts
    texts += [texts[0][:900], texts[39][50:700] + "xyz é", "", None]
    after: dict[str, Counter] = {}
    framed = [("\0" * 5 + (t or "") + "\0").encode().decode("latin-1") for t in texts]
    for text in framed[:40]:
        for i in range(5, len(text)):
            for k in range(6):
                after.setdefault(text[i - k : i], Counter())[text[i]] += 1

    def chance(context: str, byte: str) -> float:
        """By the longest context, or by the next shorter one for what is left after its bytes."""
        own, rest = after.get(context), context[1:]
        if own and byte in own:
            return (own[byte] - 0.5) / own.total()
        below = chance(rest, byte) if context else 1 / 256
        if not own:
            return below
        taken = sum(chance(rest, b) if context else 1 / 256 for b in own)
        return below * 0.5 * len(own) / own.total() / (1 - taken)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["score"] for r in compression.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert len(found) == len(texts)
    for i in (0, 39, 40, 41, 42, 43):
        exact = sum(math.log10(chance(framed[i][p - 5 : p], framed[i][p])) for p in range(5, len(framed[i])))
        assert math.isclose(found[i], exact, rel_tol=1e-6)


def test_filters_see_every_byte_and_only_their_text():
    network = quality.ByteNetwork()
    rng = np.random.default_rng(1)
    network.weights["out"], network.weights["bias"] = rng.normal(0, 1, 32), rng.normal(0, 1, 16)
    texts = ["", "a cue", "x" * 33 + "cue", "x" * 34 + "cue", "y" * 504 + "cue" * 3, "cue é " * 300]
    w, expected = network.weights, []
    for text in texts:
        raw, pooled = text.encode(), []
        for a in range(0, max(1, len(raw) - (quality.CHUNK - quality.STEP)), quality.STEP):
            chunk = np.frombuffer(raw[a : a + quality.CHUNK].ljust(quality.CHUNK, b"\0"), np.uint8)
            windows = [w["bytes"][chunk[i : i + quality.WIDTH]].ravel() @ w["filters"] for i in range(quality.CHUNK - quality.WIDTH + 1)]
            pooled.append(np.maximum(np.max(windows, 0) + w["bias"], 0))
        features = np.concatenate([np.mean(pooled, 0), np.max(pooled, 0)])
        expected.append(1 / (1 + math.exp(-(features @ w["out"] + w["base"][0]))))
    assert np.allclose(quality.score_texts(pa.array(texts), network.tables(), w), expected, atol=1e-4)


def test_a_rare_language_is_learned(spark):
    common = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("the and of that with").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(70_000 + i, "żółw łąka źdźbło gęś", "pl") for i in range(3)], "doc_id long, text string, lang string")
    field = language.train_languages(common.unionAll(rare))
    assert [r["lang_pred"] for r in language.identify_languages(rare, field).collect()] == ["pl"] * 3


def test_quality_and_language_on_held_out_documents(spark, sf001):
    found = quality.document_quality(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.9
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    field = language.train_languages(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "the and of")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language.identify_languages(odd, field).orderBy("doc_id").collect()] == [True, True, True, False]
