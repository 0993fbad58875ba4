"""Language of texts that may switch language, by a linear-chain conditional random field.

Every word scores each language by its affixes, its inner n-grams and, as a lexicon
entry, itself; learned transitions say how likely the language changes from one word
to the next. Forward-backward gives each word's probabilities given its neighbours, and
a text's language is the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import _IN_WORD, _LOWER, runs, span_hashes, text_bytes, text_slices
from encore.sources.landed import read_table

_CELLS = 1 << 16  # weights for each kind of feature
_CHAIN = 64  # words that are labelled together
_CHAINS = 1024  # chains that are labelled at once


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features, firsts): for every word the places of its weights: prefix, two suffixes, two
    inner trigrams and the word itself; text i has the words ``firsts[i]`` to ``firsts[i + 1]``."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = runs(_IN_WORD[data], offsets)
    data = np.concatenate([_LOWER[data], np.zeros(3, np.uint8)])
    whole = span_hashes(data, starts, ends)
    middle = (starts + ends) // 2

    def gram(at: np.ndarray, size: int) -> np.ndarray:
        """Up to ``size`` bytes from ``at`` that belong to the word."""
        code = np.zeros(len(at), np.uint64)
        for k in range(size):
            code = code * np.uint64(257) + np.where(at + k < ends, data[at + k].astype(np.uint64) + np.uint64(1), np.uint64(0))
        return code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)

    last3, last2 = np.maximum(ends - 3, starts), np.maximum(ends - 2, starts)
    kinds = [gram(starts, 3), gram(last3, 3), gram(last2, 2), gram(np.minimum(starts + 1, ends), 3), gram(np.maximum(middle - 1, starts), 3), whole >> np.uint64(48)]
    return np.stack([k.astype(np.int64) + i * _CELLS for i, k in enumerate(kinds)], 1), firsts


def marginals(emission: np.ndarray, used: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probabilities, pairs) of chains by forward-backward: ``emission`` and the probabilities are
    (chain, word, language), ``used`` says which words exist, and ``pairs`` sums how likely each
    language follows each other one."""
    weight = np.exp(emission - emission.max(2, keepdims=True)) + 1e-30
    weight[~used] = 1.0
    move = np.exp(transition)
    count, length, languages = emission.shape
    before, after = np.empty_like(weight), np.ones_like(weight)
    state = weight[:, 0] / weight[:, 0].sum(1, keepdims=True)
    before[:, 0] = state
    for t in range(1, length):
        state = np.where(used[:, t, None], (state @ move) * weight[:, t], state)
        state = before[:, t] = state / state.sum(1, keepdims=True)
    state = np.ones((count, languages))
    pairs = np.zeros((languages, languages))
    for t in range(length - 2, -1, -1):
        ahead = weight[:, t + 1] * state
        both = before[:, t, :, None] * move * ahead[:, None]
        both = both / both.sum((1, 2), keepdims=True) * used[:, t + 1, None, None]
        pairs += both.sum(0)
        state = np.where(used[:, t + 1, None], ahead @ move.T, state)
        state = after[:, t] = state / state.sum(1, keepdims=True)
    share = before * after
    return share / share.sum(2, keepdims=True), pairs


class LanguageField:
    """Feature weights and transitions for a list of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((6 * _CELLS, len(languages)), np.float32)
        self.transition = np.zeros((len(languages), len(languages)))

    def fit(self, features: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 128) -> None:
        """Learn from stretches of words of one language each. Chains of several random stretches
        make the field see languages change; the gradient is that of the chains' likelihood."""
        rng = np.random.default_rng(2)
        square, moved = np.full(self.weights.shape, 1e-6, np.float32), np.full(self.transition.shape, 1e-6)
        for _ in range(epochs):
            order = rng.permutation(len(features))
            for some in np.array_split(order, max(1, len(order) // (2 * batch))):
                chains = [some[i : i + 2] for i in range(0, len(some), 2)]
                ids = np.zeros((len(chains), _CHAIN, 6), np.int64)
                gold, used = np.zeros(ids.shape[:2], np.int64), np.zeros(ids.shape[:2], bool)
                for c, chain in enumerate(chains):
                    words = np.concatenate([features[i] for i in chain])[:_CHAIN]
                    ids[c, : len(words)], used[c, : len(words)] = words, True
                    gold[c, : len(words)] = np.repeat(labels[chain], [len(features[i]) for i in chain])[:_CHAIN]
                share, pairs = marginals(self.weights[ids].sum(2, dtype=np.float64), used, self.transition)
                share[np.arange(len(chains))[:, None], np.arange(_CHAIN), gold] -= 1
                slope = np.zeros_like(self.weights)
                np.add.at(slope, ids[used], (share[used] / len(chains))[:, None].astype(np.float32))
                both = used[:, 1:] & used[:, :-1]
                np.subtract.at(pairs, (gold[:, :-1][both], gold[:, 1:][both]), 1)
                pairs /= len(chains)
                square += slope**2
                moved += pairs**2
                self.weights -= 0.2 * slope / np.sqrt(square)
                self.transition -= 0.2 * pairs / np.sqrt(moved)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Each text's share of words by language, from the probabilities of all its words. The
        words are labelled in chains of ``_CHAIN``; a text without words has equal shares."""
        features, firsts = word_features(texts)
        counts = np.diff(firsts)
        chains = -(-counts // _CHAIN)
        owner = np.repeat(np.arange(len(counts)), chains)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
        start = firsts[:-1][owner] + nth * _CHAIN
        size = np.minimum(_CHAIN, firsts[1:][owner] - start)
        total = np.full((len(counts), len(self.languages)), 1e-9)
        for a in range(0, len(owner), _CHAINS):
            at = start[a : a + _CHAINS, None] + np.arange(_CHAIN)
            used = np.arange(_CHAIN) < size[a : a + _CHAINS, None]
            at = np.where(used, at, 0)
            emission = np.zeros((*at.shape, len(self.languages)))
            emission[used] = sum(self.weights[features[at[used], k]] for k in range(6))
            share, _ = marginals(emission, used, self.transition)
            np.add.at(total, owner[a : a + _CHAINS], (share * used[:, :, None]).sum(1))
        return total / total.sum(1, keepdims=True)


def train_languages(docs: DataFrame, per_language: int = 1500, stretch: int = 30) -> LanguageField:
    """Fit the field on documents with a text and a language (doc_id, text, lang), with one stretch of
    words from anywhere in each. A language with more than ``per_language`` documents gives about
    that many, chosen by a hash of their ids; a rarer one gives all."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select(F.xxhash64("doc_id", F.lit(3)).alias("h"), "lang", "text")
    sizes = known.select("lang", "h").distinct().groupBy("lang").count().orderBy("lang").collect()
    languages = [name for name, _ in sizes]
    shares = docs.sparkSession.createDataFrame([(name, per_language / size) for name, size in sizes], "lang string, share double")
    known = known.join(F.broadcast(shares), "lang").where(F.col("h") / 2.0**64 + 0.5 <= F.col("share"))
    words = F.split("text", r"[\x20\x09-\x0D]+")
    start = F.pmod(F.xxhash64("h"), F.greatest(F.size(words) - stretch, F.lit(1))).cast("int") + 1
    rows = known.select("h", "lang", F.array_join(F.slice(words, start, stretch), " ").alias("text")).toPandas()
    rows = rows.sort_values(["h", "text"], ignore_index=True)
    field = LanguageField(languages)
    features, firsts = word_features(pa.array(rows["text"], pa.large_string()))
    labels = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    own = [features[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
    some = [i for i, words in enumerate(own) if len(words)]
    if some:
        field.fit([own[i] for i in some], labels[some])
    return field


def identify_languages(docs: DataFrame, field: LanguageField, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's words in that language.

    The whole text counts. A text that is null or has no letter is ``und`` with score 0, as is
    every text when no language was learned. Repeated rows get the same result. All other
    columns are kept, but for ones named lang_pred or score, which are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        names, scores = [np.array([], object)], [np.array([], float)]
        for a, b in text_slices(texts, 1 << 20):  # what a worker holds besides the batch stays small
            some = texts.slice(a, b - a)
            shares = model.value.shares(some) if model.value.languages else np.zeros((b - a, 1))
            letters = np.array([t is not None and any(map(str.isalpha, t)) for t in some.to_pylist()], bool)
            names.append(np.where(letters, np.array([*model.value.languages, "und"], object)[shares.argmax(1)], "und"))
            scores.append(np.where(letters, shares.max(1), 0.0))
        columns = [pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores), pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    found = docs.withColumn("_language", label(text))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language by a field that never saw a quarter of the documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    field = train_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), field)
    return found.select("doc_id", "held_out", "lang_pred", "score")
