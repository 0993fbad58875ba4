"""Byte-pair encoding of documents that encodes text shared between them once.

A rolling hash over the last bytes decides where a text is cut, so equal passages are
cut alike wherever they stand. Chunks that occur once are encoded where they are read.
Chunks that occur more often are encoded once each, and documents refer to them.

A chunk's first and last tokens can differ from those of the whole text, since a word may go on
in the next chunk. A vocabulary of this kind never joins a word to the space that follows
it, so a space after a letter or sign always starts a new word. From the first
such space of a chunk to the last, its own ids and those of the whole text agree exactly; what
stands around a join, from the last such space before it to the first one after it,
is encoded anew, over as many chunks as that takes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import vocabulary_path, word_tokenizer
from encore.llm.words import text_bytes, text_slices
from encore.session import new_folder
from encore.sources.landed import read_table

WINDOW = 16  # bytes that decide about a cut; shorter than any chunk but a text's last
_FACTOR = 0x9E3779B1
_VALUES = np.random.default_rng(3).integers(1, 1 << 32, 256, dtype=np.uint32)
_STEP = 1 << 20  # bytes of text handled at once, unless one text is longer
_LEAD_BITS = 24  # the filter of repeated chunks takes 2 MB, whatever the input

KEYS = "text1 long, text2 long"
PIECE = "at int, head binary, ids binary, tail binary"


def _hits(data: np.ndarray, average: int) -> np.ndarray:
    """Where the hash of the last WINDOW bytes asks for a cut, on average every ``average`` bytes."""
    h, span, factor = _VALUES[data], 1, _FACTOR
    while span < WINDOW:
        h[span:] = h[span:] + h[:-span] * np.uint32(factor)
        span, factor = span * 2, factor * factor % (1 << 32)
    after = np.flatnonzero(h < (1 << 32) // average) + 1
    after = after[after < len(data)]
    return after[data[after] & 0xC0 != 0x80]  # never within a character


def chunk_starts(data: np.ndarray, offsets: np.ndarray, average: int) -> list[list[int]]:
    """The starts of each text's chunks, of ``average`` / 4 to 16 * ``average`` bytes but for the last."""
    hits = _hits(data, average).tolist()
    least, most, found = max(WINDOW, average // 4), 16 * average, []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        starts = [begin]
        while (at := starts[-1] + least) < end:
            i = bisect_left(hits, at)
            cut = min(hits[i] if i < len(hits) else end, starts[-1] + most)
            if cut >= end:
                break
            while data[cut] & 0xC0 == 0x80:
                cut -= 1
            starts.append(cut)
        found.append(starts)
    return found


def _key(text: bytes) -> tuple[int, int]:
    digest = hashlib.blake2b(text, digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def _cut_texts(texts: pa.Array, average: int) -> Iterator[tuple[int, tuple[int, int], list[bytes], list[tuple[int, int]]]]:
    """(row, key of the text, chunks, keys of the chunks) for every text; null as empty."""
    for first, last in text_slices(texts, _STEP):
        data, offsets = text_bytes(texts.slice(first, last - first))
        raw = data.tobytes()
        for i, starts in enumerate(chunk_starts(data, offsets, average)):
            chunks = [raw[a:b] for a, b in zip(starts, [*starts[1:], int(offsets[i + 1])])]
            yield first + i, _key(b"".join(chunks)), chunks, [_key(c) for c in chunks]


def _safe_ends(text: bytes) -> tuple[int, int]:
    """The first and last space that surely starts a word; (-1, -1) without one."""
    data = np.frombuffer(text, np.uint8)
    sure = (data > 0x20) & (data < 0x7F)
    sure[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    found = np.flatnonzero((data[1:] == 0x20) & sure[:-1])
    return (int(found[0]) + 1, int(found[-1]) + 1) if len(found) else (-1, -1)


def _encode_all(vocabulary: str, texts: list[bytes]) -> list[np.ndarray]:
    """The ids of each text."""
    out: list[np.ndarray] = []
    column = pa.array(texts, pa.large_binary()).cast(pa.large_string())
    for a, b in text_slices(column, _STEP):
        ids, firsts = word_tokenizer(vocabulary).encode(column.slice(a, b - a))
        out += np.split(ids, firsts[1:-1])
    return out


def _pieces(vocabulary: str, texts: list[bytes]) -> list[tuple[bytes, bytes | None, bytes | None]]:
    """(head, ids, tail) of each text: the ids hold between its first and last safe space; without
    one, all of it is head."""
    ends = [_safe_ends(t) for t in texts]
    inner = _encode_all(vocabulary, [t[a:b] if a >= 0 else b"" for t, (a, b) in zip(texts, ends)])
    return [(t[:a], ids.tobytes(), t[b:]) if a >= 0 else (t, None, None) for t, (a, b), ids in zip(texts, ends, inner)]


def _small(batches: Iterator[pa.RecordBatch], column: int, size: int = _STEP) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``size`` bytes of ``column``, so that memory doesn't grow with long texts in a row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // size)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(a, b - a)


def _rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _repeated_filter(chunks: DataFrame) -> np.ndarray:
    """A bit for every value of a chunk key's leading bits: set where a chunk occurs more than once.
    Chunks that share those bits with one are encoded through the shared table too, which changes no result."""
    repeated = chunks.groupBy("chunk1", "chunk2").count().where("count > 1")
    lead = repeated.select((F.shiftrightunsigned("chunk1", 64 - _LEAD_BITS) + 1).alias("lead"))
    maps = lead.groupBy(F.bitmap_bucket_number("lead").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("lead")).alias("bits")
    )
    bits = np.zeros(1 << (_LEAD_BITS - 3), np.uint8)
    for bucket, some in maps.collect():  # 512 rows of 4 KB at most
        bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(some, np.uint8)
    return bits


def encode_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None, average: int = 512
) -> tuple[DataFrame, DataFrame]:
    """Two tables: (doc_id, text1, text2), a row for each row of ``docs``, and (text1, text2, ids), a
    row for each distinct text. ``ids`` holds its token ids by the ``vocabulary`` file as
    little-endian unsigned 32-bit integers; text1 and text2 together are a 128-bit key of the text.

    Null texts count as empty and have no ids. Special tokens of the vocabulary are recognised where
    a text spells them out; none are added. Repeated rows and rows without an id stay; other
    columns are ignored; an empty table gives two empty ones. Texts are cut into chunks of
    ``average`` bytes or so, which changes no result.
    """
    spark, vocabulary = docs.sparkSession, vocabulary or vocabulary_path()
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    long, binary = pa.int64(), pa.binary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "text1", "text2", "at", "chunk1", "chunk2"]
        for batch in _small(batches, 1):
            rows = [(i, *key, at, *k) for i, key, _, keys in _cut_texts(batch.column(1), average) for at, k in enumerate(keys)]
            found = _rows(rows, names, [long, long, long, pa.int32(), long, long])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(found.column(0)), *found.columns[1:]], names=["doc_id", *names[1:]])

    folder = new_folder(spark, "chunks")
    docs.mapInArrow(cut, f"doc_id long, {KEYS}, at int, chunk1 long, chunk2 long").write.parquet(folder)
    chunks = spark.read.parquet(folder)
    bits = spark.sparkContext.broadcast(_repeated_filter(chunks))

    def repeats(key: tuple[int, int]) -> bool:
        lead = (key[0] & (1 << 64) - 1) >> (64 - _LEAD_BITS)
        return bool(bits.value[lead >> 3] >> (lead & 7) & 1)

    def shared_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chunks that documents share, each once for a batch."""
        for batch in _small(batches, 0):
            found = {k: c for _, _, some, keys in _cut_texts(batch.column(0), average) for c, k in zip(some, keys) if repeats(k)}
            yield _rows([(*k, c) for k, c in found.items()], ["chunk1", "chunk2", "chunk"], [long, long, binary])

    def encode_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, 2):
            parts = _pieces(vocabulary, batch.column(2).to_pylist())
            some = _rows(parts, ["head", "ids", "tail"], [binary] * 3)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *some.columns], names=["chunk1", "chunk2", "head", "ids", "tail"])

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that share no chunk."""
        for batch in _small(batches, 0):
            alone = [(key, b"".join(some)) for _, key, some, keys in _cut_texts(batch.column(0), average) if not any(map(repeats, keys))]
            ids = _encode_all(vocabulary, [t for _, t in alone])
            yield _rows([(*key, i.astype("<u4").tobytes()) for (key, _), i in zip(alone, ids)], ["text1", "text2", "ids"], [long, long, binary])

    def encode_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What other documents have between shared chunks."""
        names, types = ["text1", "text2", "at", "head", "ids", "tail"], [long, long, pa.int32(), binary, binary, binary]
        for batch in _small(batches, 0):
            places, texts = [], []
            for _, key, some, keys in _cut_texts(batch.column(0), average):
                known = [repeats(k) for k in keys]
                if not any(known):
                    continue
                for at, (chunk, skip) in enumerate(zip(some, known)):
                    if skip:
                        continue
                    if at and not known[at - 1]:
                        texts[-1] += chunk
                    else:
                        places.append((*key, at))
                        texts.append(chunk)
            yield _rows([(*place, *part) for place, part in zip(places, _pieces(vocabulary, texts))], names, types)

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each text from its pieces in order; texts around joins are encoded together."""
        kind = word_tokenizer(vocabulary).dtype
        key, parts, seam = None, [], b""
        done: list[tuple[tuple[int, int], list]] = []  # ids, or the text of a seam
        held = 0

        def flush() -> pa.RecordBatch:
            seams = [p for _, some in done for p in some if isinstance(p, bytes)]
            again = iter(_encode_all(vocabulary, seams))
            rows = [(*k, np.concatenate([next(again) if isinstance(p, bytes) else p for p in some]).astype("<u4").tobytes()) for k, some in done]
            return _rows(rows, ["text1", "text2", "ids"], [long, long, binary])

        for batch in batches:
            for t1, t2, _, head, ids, tail in zip(*(c.to_pylist() for c in batch.columns)):
                if (t1, t2) != key:
                    if key:
                        done.append((key, [*parts, seam]))
                    if held > _STEP:
                        yield flush()
                        done, held = [], 0
                    key, parts, seam = (t1, t2), [], b""
                seam += head
                if ids is not None:
                    parts += [seam, np.frombuffer(ids, kind)]
                    seam = tail
                held += len(head) + len(ids or b"")
        if key:
            done.append((key, [*parts, seam]))
            yield flush()

    texts = docs.select("text")
    once = texts.mapInArrow(shared_texts, "chunk1 long, chunk2 long, chunk binary").groupBy("chunk1", "chunk2").agg(F.first("chunk").alias("chunk"))
    encoded = once.mapInArrow(encode_shared, "chunk1 long, chunk2 long, head binary, ids binary, tail binary")
    # Copies of a document hold the same chunks at the same places, so they count once from here on.
    places = chunks.select("text1", "text2", "at", "chunk1", "chunk2").distinct()
    pieces = places.join(encoded, ["chunk1", "chunk2"]).select("text1", "text2", "at", "head", "ids", "tail")
    pieces = pieces.unionAll(texts.mapInArrow(encode_rest, f"{KEYS}, {PIECE}"))
    joined = pieces.repartition("text1", "text2").sortWithinPartitions("text1", "text2", "at")
    ids = joined.mapInArrow(join_pieces, f"{KEYS}, ids binary").unionAll(texts.mapInArrow(encode_whole, f"{KEYS}, ids binary"))
    return chunks.where("at = 0").select("doc_id", "text1", "text2"), ids


def _decoded(batches: Iterator[pa.RecordBatch], spelled: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Batches (text1, text2, ids) with the text that the ids stand for; ``spelled`` has the bytes of each id."""
    for batch in _small(batches, 2):
        texts = []
        for some in batch.column(2):
            found = b"".join(map(spelled.__getitem__, np.frombuffer(some.as_buffer(), "<u4").tolist()))
            texts.append(found.decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["text1", "text2", "ids", "text"])


def decode_ids(ids: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``ids`` (text1, text2, ids) with the decoded ``text`` added; bytes that are no UTF-8 are replaced."""
    spelled = word_tokenizer(vocabulary or vocabulary_path()).token_bytes()
    return ids.select("text1", "text2", "ids").mapInArrow(lambda batches: _decoded(batches, spelled), f"{KEYS}, ids binary, text string")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text they decode to."""
    vocabulary = vocabulary_path()
    members, ids = encode_documents(read_table(spark, source_dir, "documents"), vocabulary=vocabulary)
    spelled = word_tokenizer(vocabulary).token_bytes()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text1", "text2", "n_tokens", "ids_sha256", "decoded_sha256"]
        for batch in _decoded(batches, spelled):
            sums = []
            for some, text in zip(batch.column(2), batch.column(3)):
                listed = np.frombuffer(some.as_buffer(), "<u4").tolist()
                written = ",".join(map(str, listed)).encode()
                sums.append((len(listed), hashlib.sha256(written).hexdigest(), hashlib.sha256(text.as_buffer()).hexdigest()))
            some = _rows(sums, names[2:], [pa.int64(), pa.string(), pa.string()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *some.columns], names=names)

    sums = ids.mapInArrow(digest, f"{KEYS}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return members.join(sums, ["text1", "text2"]).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
