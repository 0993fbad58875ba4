"""How far the words of a source differ from those of other sources in its language.

Counting needs to know which words are equal, not how they are spelled, so
words travel as 64-bit digests. The least and the greatest spelling of each digest show
where two words share one; only those few words are counted again by their
spelling. Results get their spelling back at the end, once they are known to be wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.words import runs, span_hashes, text_bytes, text_slices
from encore.session import new_folder
from encore.sources.landed import read_table

_IN_TERM = np.zeros(256, bool)  # letters A-Z and a-z, and every byte of other characters than ASCII
_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_SHUFFLED = np.random.default_rng(5).permutation(256).astype(np.uint8)
SCALE = 1_000_000_000
TERM = ["digest", "part"]  # part tells words apart that share a digest; 0 for all others


def _terms(texts: pa.Array, digest_bits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, starts, ends, text of each term, digest of each term) by stretches of texts."""
    for first, last in text_slices(texts, 16 << 20):
        data, offsets = text_bytes(texts.slice(first, last - first))
        starts, ends, firsts = runs(_IN_TERM[data], offsets)
        data = _LOWER[data]
        digests = (span_hashes(data, starts, ends) >> np.uint64(64 - digest_bits)).view(np.int64)
        yield first, last, data, starts, ends, np.repeat(np.arange(last - first), np.diff(firsts)), digests


def _spellings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(digests, terms): every distinct term at least once. Terms that share a digest differ in a second one."""
    second = span_hashes(_SHUFFLED[data], starts, ends)
    first = np.union1d(*[pd.Series(d).drop_duplicates().index for d in (digests, second)]).astype(np.int64)
    raw = data.tobytes()
    terms = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return digests[first], pa.array(terms, pa.binary()).cast(pa.string())


def _tally(batch: pa.RecordBatch, first: int, last: int, owner: np.ndarray, codes: np.ndarray, kinds: int) -> tuple[list, np.ndarray]:
    """Columns (lang, source, n, docs) for the texts ``first`` to ``last`` of a batch, and the term
    of each entry: how often it occurs in the group's texts and in how many of them."""
    langs, sources = (pd.factorize(batch.column(i).slice(first, last - first).to_pandas()) for i in (0, 1))
    group = langs[0].astype(np.int64) * len(sources[1]) + sources[0]
    in_text, times = np.unique(owner * kinds + codes, return_counts=True)
    found, at = np.unique(group[in_text // kinds] * kinds + in_text % kinds, return_inverse=True)
    of_lang, of_source = np.divmod(found // kinds, max(1, len(sources[1])))
    names = [pa.array(values[1], pa.string()).take(pa.array(which)) for values, which in ((langs, of_lang), (sources, of_source))]
    n, docs = np.bincount(at, times, len(found)), np.bincount(at, minlength=len(found))
    return [*names, pa.array(n.astype(np.int64)), pa.array(docs.astype(np.int64))], found % kinds


def count_terms(docs: DataFrame, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """(lang, source, digest, part, n, docs) and the terms' spelling (digest, part, term) for ``docs``
    (lang, source, text)."""
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _, _, owner, digests in _terms(batch.column(2), digest_bits):
                codes, kinds = pd.factorize(digests)
                columns, of = _tally(batch, first, last, owner, codes, max(1, len(kinds)))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(kinds[of])], names=["lang", "source", "n", "docs", "digest"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, starts, ends, _, digests in _terms(batch.column(0), digest_bits):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _spellings(data, starts, ends, digests)], names=["digest", "term"])

    counts, names = new_folder(spark, "term-counts"), new_folder(spark, "term-names")
    counted = docs.mapInArrow(count, "lang string, source string, n long, docs long, digest long")
    counted.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).write.parquet(counts)
    spelled = docs.select("text").mapInArrow(spell, "digest long, term string")
    spelled.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")).write.parquet(names)
    counted, spelled = spark.read.parquet(counts), spark.read.parquet(names)
    # With 64 bits, ten billion distinct words hold a few such pairs.
    shared = np.array([r[0] for r in spelled.where("term <> last").select("digest").collect()], np.int64)
    counted, spelled = counted.withColumn("part", F.lit(0)), spelled.withColumn("part", F.lit(0))
    if not len(shared):
        return counted, spelled.select(*TERM, "term")

    def count_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts, ends, owner, digests in _terms(batch.column(2), digest_bits):
                mine = np.flatnonzero(np.isin(digests, shared))
                raw = data.tobytes()
                terms = np.array([raw[a:b] for a, b in zip(starts[mine].tolist(), ends[mine].tolist())], object)
                codes, kinds = pd.factorize(terms)
                columns, of = _tally(batch, first, last, owner[mine], codes, max(1, len(kinds)))
                term = pa.array(kinds[of], pa.binary()).cast(pa.string())
                digest = pd.Series(digests[mine]).groupby(codes).first().to_numpy(np.int64)[of]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(digest), term], names=["lang", "source", "n", "docs", "digest", "term"])

    again = docs.mapInArrow(count_again, "lang string, source string, n long, docs long, digest long, term string")
    folder = new_folder(spark, "term-counts")
    again.groupBy("lang", "source", "digest", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).write.parquet(folder)
    again = spark.read.parquet(folder)
    parts = again.select("digest", "term").distinct().withColumn("part", F.row_number().over(Window.partitionBy("digest").orderBy("term")))
    again = again.join(parts, ["digest", "term"]).select(counted.columns)
    alone = spelled.where("term = last")
    counted = counted.join(alone.select("digest"), "digest", "left_semi").select(counted.columns)
    return counted.unionAll(again), alone.select(*TERM, "term").unionAll(parts.select(*TERM, "term"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), exact for any counts."""
    above = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 3, top: int = 200,
    digest_bits: int = 64,
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart from others of its language.

    A term is a run of letters A-Z, lower-cased, and characters beyond ASCII. Each language keeps the
    terms in at least ``min_docs`` of its rows. A group of texts gives each of them the smoothed share
    p = 1 + floor(10**9 * (n + 1) / (N + V)): n is how often the term occurs there, N the sum of n, V the number of
    kept terms. Two shares p and q differ by floor((p - q)**2 / q).

    ``part`` is "pair" for every other source of the language: ``value`` sums the differences over all
    kept terms, q being the other source's share. It is "term" for the ``top`` terms that occur in the source with a greater share than
    in the language as a whole, q being the language's share. ``rank`` starts at 1 in each part of a source: greatest value
    first, then by item. Null texts, languages and sources count as empty; repeated rows count each
    time; other columns are ignored; an empty table gives no rows. All arithmetic is exact.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counted, spelled = count_terms(docs, digest_bits)
    kept = counted.groupBy("lang", *TERM).agg(F.sum("docs").alias("docs"), F.sum("n").alias("all_n")).where(F.col("docs") >= min_docs).drop("docs")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("all_n").alias("lang_total"))
    folder = new_folder(spark, "kept-terms")
    counted.drop("docs").join(kept, ["lang", *TERM]).write.parquet(folder)
    counted = spark.read.parquet(folder)

    # One row for every source of a language: few next to the terms.
    sums = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sums, ["lang", "source"], "left").na.fill(0)
    groups = groups.withColumn("p0", _share(F.lit(0), F.col("total"), F.col("kept")))
    folder = new_folder(spark, "sources")
    groups.write.parquet(folder)
    groups = spark.read.parquet(folder)
    shares = counted.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("kept")))

    of_lang = _share(F.col("all_n"), F.col("lang_total"), F.col("kept"))
    own = shares.withColumn("q", of_lang).where("p > q").select("lang", "source", *TERM, _distance(F.col("p"), F.col("q")).alias("value"))
    # Equal values at the limit stay until their spelling settles which come first.
    best = own.withColumn("at", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(F.col("at") <= top)
    terms = best.join(spelled, TERM).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    # Sum over all terms as if neither source had any of them, then correct for those of one source and those of both.
    left = groups.select("lang", "source", "kept", F.col("own").alias("own_a"), F.col("p0").alias("a0"))
    right = groups.select("lang", F.col("source").alias("item"), F.col("own").alias("own_b"), F.col("p0").alias("b0"))
    pairs = left.join(right, "lang").where("source <> item")
    none = _distance(F.col("a0"), F.col("b0"))
    levels = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("m"))
    of_a = pairs.join(levels, ["lang", "source"]).select("lang", "source", "item", (F.col("m") * _distance(F.col("p"), F.col("b0"))).alias("v"))
    of_b = pairs.join(levels.withColumnRenamed("source", "item"), ["lang", "item"]).select("lang", "source", "item", (F.col("m") * _distance(F.col("a0"), F.col("p"))).alias("v"))
    rest = pairs.select("lang", "source", "item", ((F.col("kept") - F.col("own_a") - F.col("own_b")) * none).alias("v"))
    a = shares.select("lang", *TERM, F.col("source").alias("a"), F.col("p").alias("pa"), F.col("p0").alias("a0"))
    b = shares.select("lang", *TERM, F.col("source").alias("b"), F.col("p").alias("pb"), F.col("p0").alias("b0"))

    def both(p: str, q: str, p0: str, q0: str) -> Column:
        p, q, p0, q0 = map(F.col, (p, q, p0, q0))
        return F.sum(_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0))

    common = a.join(b, ["lang", *TERM]).where("a < b").groupBy("lang", "a", "b").agg(both("pa", "pb", "a0", "b0").alias("ab"), both("pb", "pa", "b0", "a0").alias("ba"))
    turns = [F.struct(F.col(x).alias("source"), F.col(y).alias("item"), F.col(v).alias("v")) for x, y, v in (("a", "b", "ab"), ("b", "a", "ba"))]
    common = common.select("lang", F.inline(F.array(*turns)))
    parts = rest.unionAll(of_a).unionAll(of_b).unionAll(common)
    pairs = parts.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("v").alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionAll(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each source of the documents differs from the others of its language, and by which terms."""
    return audit_sources(read_table(spark, source_dir, "documents"))
