"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over a document's bytes. Each takes its maximum in every one of
the overlapping chunks that cover the whole document, and the chunks' maxima, as a
mean and as an overall maximum, give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import text_bytes, text_slices
from encore.sources.landed import read_table

WIDTH, CHUNK, STEP = 8, 512, 448  # bytes under a filter, in a chunk, and from one chunk to the next


class ByteNetwork:
    """Byte embeddings, filters and one logistic output."""

    def __init__(self, filters: int = 16, embedding: int = 4, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, embedding)), "filters": rng.normal(0, 0.3, (WIDTH * embedding, filters)),
            "bias": np.zeros(filters), "out": np.zeros(2 * filters), "base": np.zeros(1),
        }

    def fit(self, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray, steps: int = 800, batch: int = 64) -> None:
        """Learn from chunks (rows of CHUNK bytes) of documents numbered by ``owner``, with Adam."""
        rng = np.random.default_rng(5)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        first = np.searchsorted(owner, np.arange(len(labels) + 1))
        for step in range(1, steps + 1):
            docs = rng.choice(len(labels), min(batch, len(labels)), replace=False)
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            sizes = first[docs + 1] - first[docs]
            for k, g in self._gradients(chunks[rows], np.cumsum(sizes) - sizes, sizes, labels[docs]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= 0.01 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def _gradients(self, chunks: np.ndarray, first: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict:
        w = self.weights
        seen = w["bytes"][chunks].reshape(len(chunks), -1)
        size = w["bytes"].shape[1]
        windows = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * size, 1)[:, ::size]
        response = windows @ w["filters"]
        at = response.argmax(1)
        rows = np.arange(len(chunks))[:, None]
        top = np.take_along_axis(response, at[:, None], 1)[:, 0] + w["bias"]
        pooled = np.maximum(top, 0)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        average, largest = np.add.reduceat(pooled, first) / sizes[:, None], np.maximum.reduceat(pooled, first)
        features = np.concatenate([average, largest], 1)
        error = (1 / (1 + np.exp(-(features @ w["out"] + w["base"]))) - labels) / len(labels)
        back = error[:, None] * w["out"]
        n = len(w["bias"])
        to_pool = (back[:, :n] / sizes[:, None])[doc] + back[:, n:][doc] * (pooled == largest[doc])
        to_pool *= top > 0
        used = windows[rows, at]  # chunk, filter, window
        to_filters = np.einsum("cf,cfw->wf", to_pool, used)
        to_bytes = np.zeros_like(w["bytes"])
        spread = (to_pool[:, :, None] * w["filters"].T).reshape(len(chunks), n, WIDTH, size)
        np.add.at(to_bytes, chunks[rows[:, :, None], at[:, :, None] + np.arange(WIDTH)], spread)
        return {"bytes": to_bytes, "filters": to_filters, "bias": to_pool.sum(0), "out": features.T @ error, "base": error.sum(keepdims=True)}

    def tables(self) -> np.ndarray:
        """What every pair of bytes adds to the filters at each of its places under them."""
        size = self.weights["bytes"].shape[1]
        single = np.stack([self.weights["bytes"] @ self.weights["filters"][k * size : (k + 1) * size] for k in range(WIDTH)])
        pairs = single[0::2, :, None] + single[1::2, None, :]
        return pairs.reshape(WIDTH // 2, 65536, -1).astype(np.float32)


def score_texts(texts: pa.Array, tables: np.ndarray, weights: dict) -> np.ndarray:
    """The probability of each text; null and empty ones are scored as no bytes at all."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    begin = np.concatenate([[0], np.cumsum(sizes + WIDTH)])  # each text is followed by zeros
    padded = np.zeros(begin[-1] + WIDTH, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begin[:-1] - offsets[:-1], sizes)] = data
    pairs = padded[:-1].astype(np.int64) << 8 | padded[1:]  # from every byte on
    count = int(begin[-1])
    response = tables[0][pairs[:count]]
    for k in range(1, len(tables)):
        response += tables[k][pairs[2 * k : 2 * k + count]]
    chunks = np.maximum(1, -(-(sizes - (CHUNK - STEP)) // STEP))
    doc = np.repeat(np.arange(len(sizes)), chunks)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    start = begin[doc] + nth * STEP
    end = np.minimum(start + CHUNK - WIDTH, begin[doc] + sizes[doc]) + 1  # no filter reaches the next text
    top = np.maximum.reduceat(response, np.stack([start, end], 1).ravel())[::2] + weights["bias"]
    pooled, first = np.maximum(top, 0), np.cumsum(chunks) - chunks
    features = np.concatenate([np.add.reduceat(pooled, first) / chunks[:, None], np.maximum.reduceat(pooled, first)], 1)
    return 1 / (1 + np.exp(-(features @ weights["out"] + weights["base"])))


def train_quality(docs: DataFrame, labels: DataFrame, most_docs: int = 2000, most_chunks: int = 8) -> ByteNetwork:
    """Fit the network on at most ``most_docs`` labelled documents (doc_id, quality), chosen by a
    hash of their ids, with at most ``most_chunks`` chunks from anywhere in each."""
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(most_docs)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, quality, parts = [], [], []
            for name, text, label in zip(*(c.to_pylist() for c in batch.columns)):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                starts = np.arange(max(1, -(-(len(raw) - (CHUNK - STEP)) // STEP))) * STEP
                if len(starts) > most_chunks:
                    starts = np.random.default_rng(abs(name)).choice(starts, most_chunks, replace=False)
                for a in starts.tolist():
                    names.append(name)
                    quality.append(label)
                    parts.append(raw[a : a + CHUNK].tobytes().ljust(CHUNK, b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(quality, pa.int32()), pa.array(parts, pa.binary())], ["doc_id", "quality", "chunk"])

    rows = found.select("doc_id", "text", F.col("quality").cast("int")).mapInArrow(cut, "doc_id long, quality int, chunk binary").toPandas()
    network = ByteNetwork()
    if len(rows):
        rows = rows.sort_values(["doc_id", "chunk"], ignore_index=True)
        owner = rows["doc_id"].factorize()[0]
        chunks = np.frombuffer(b"".join(rows["chunk"]), np.uint8).reshape(-1, CHUNK)
        network.fit(chunks, owner, rows["quality"].groupby(owner).first().to_numpy(float))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a text is of good quality. The whole
    text counts. Null and empty texts get the score of an empty one, repeated rows the same
    score; every other column is kept, but for one named ``score``, which is replaced."""
    model = docs.sparkSession.sparkContext.broadcast((network.tables(), network.weights))

    @F.pandas_udf("double")
    def probability(texts):
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        return texts.__class__(np.concatenate([np.zeros(0), *(score_texts(column.slice(a, b - a), *model.value) for a, b in text_slices(column, 1 << 20))]))

    return docs.withColumn(score, probability(text))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score by a network that never saw a fifth of the labels."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = train_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
