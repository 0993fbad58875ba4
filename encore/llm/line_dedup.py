"""Removal of lines that repeat, exactly or but for a few edits, across documents.

Lines are near when one word in eight differs, and up to five words in long lines, or when
one character does. A line within k edits of another leaves one of k + 1 segments of it as
they are. With the edits dealt before and after it, that segment lies at most as many places
from where it would stand, counted from the nearer end of the line. So every distinct line
is indexed under its segments, and probes with the few substrings that can match a segment
of a line as long or slightly shorter; lines that meet are compared by a banded edit
distance. Words are compared as one character each, so both kinds of edits take the same
path; these characters all take four bytes, so segments are cut without reading what stands
before them. Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.presence import among
from encore.session import ensure_checkpoint_dir
from encore.sources.files import Scratch
from encore.sources.landed import read_table

WORDS_PER_EDIT = 8
MOST_EDITS = 5
CODE_BYTES = 4


def _word_codes(line: Column) -> Column:
    """The line with one character for each word between spaces, as UTF-8. Different words get the same
    one once in 524,288 times, which makes two lines look one edit nearer."""
    free, fixed = F.lit(0x023F3F3F).cast("long"), F.lit(0xF1808080).cast("long")  # any such four bytes are a character
    code = F.transform(F.split(line, " "), lambda word: F.hex(F.xxhash64(word).bitwiseAND(free).bitwiseOR(fixed)))
    return F.unhex(F.array_join(code, ""))


def _n_words(words: Column) -> Column:
    return (F.octet_length(words) / CODE_BYTES).cast("int")


def _places(docs: DataFrame, doc_id: str) -> Column:
    """Where the line ``at`` of the document ``doc`` stands, as one number: such minima aggregate without
    a sort. If all ids leave room for the line's number in 64 bits, it is a long, which takes far less work."""
    ids = F.col(doc_id).cast("long")
    least, most = docs.agg(F.min(ids), F.max(ids)).first()
    last = (1 << 32) - 1  # rows without an id
    if least is None or (least >= -last and most < last):
        return F.shiftleft(F.least("doc", F.lit(last)), 31) + F.col("at")
    place = F.col("doc").cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)") + F.col("at")
    return place.cast("decimal(38,0)")


def _windows(spark: SparkSession) -> DataFrame:
    """Where a segment can stand, for each number of edits: ``whole`` segments from the start of the
    line, or from its end if negative, and ``shift`` places on."""
    rows = []
    for edits in range(1, MOST_EDITS + 1):
        for part in range(edits + 1):
            whole, most = (part, part) if 2 * part <= edits else (part - edits - 1, edits - part)
            rows += [(edits, part, whole, shift) for shift in range(-most, most + 1)]
    return F.broadcast(spark.createDataFrame(rows, "edits int, part int, whole int, shift int"))


def _segment_keys(distinct: DataFrame) -> DataFrame:
    """(key, step, edits, length, is_segment, id, first) for each line: over its characters (step 10) if
    it has few words, and over its words (step 8) if it has enough.

    Lines of a like length form a level with one segment size and number of edits. The shorter
    of two lines sets the level, so a line just above a level's end is also keyed for that level."""
    chars = distinct.where("line IS NOT NULL").select(
        "id", "first", F.lit(10).alias("step"), F.length("line").alias("length"), "line", F.lit(None).cast("binary").alias("words")
    )
    words = distinct.where("words IS NOT NULL").select(
        "id", "first", F.lit(WORDS_PER_EDIT).alias("step"), _n_words(F.col("words")).alias("length"),
        F.lit(None).cast("string").alias("line"), "words",
    )
    forms = chars.unionAll(words)
    by_char = F.col("step") == 10

    def edits_at(level: Column) -> Column:
        return F.when(by_char, F.lit(1)).otherwise(level)

    top = F.floor(F.col("length") / F.col("step")).cast("int")
    forms = forms.withColumn("own", F.when(by_char, top).otherwise(F.least(top, F.lit(MOST_EDITS))))
    below = F.col("own") - 1
    reaches = (below > 0) & (F.col("length") - edits_at(below) < F.col("own") * F.col("step"))
    levels = F.when(reaches, F.array("own", below)).otherwise(F.array("own"))
    placed = forms.withColumn("level", F.explode(levels)).withColumn("edits", edits_at(F.col("level")))
    placed = placed.join(_windows(distinct.sparkSession), "edits")
    size = F.floor(F.col("level") * F.col("step") / (F.col("edits") + 1)).cast("int")
    start = F.col("whole") * size + F.col("shift") + F.when(F.col("whole") < 0, F.col("length")).otherwise(0)
    in_words = F.substring("words", start * CODE_BYTES + 1, size * CODE_BYTES)
    key = F.xxhash64("step", "level", "part", F.substring("line", start + 1, size), in_words)  # one of them is null
    is_segment = F.col("shift") == 0
    return placed.select(key.alias("key"), "step", "edits", "length", is_segment.alias("is_segment"), "id", "first")


def _texts_of(texts: DataFrame, by: str, wanted: DataFrame, name: str) -> DataFrame:
    """Most of the texts that ``wanted`` doesn't name are left out, before the join shuffles them."""
    return among(texts, F.xxhash64(by), wanted.select(F.xxhash64(name).alias("hash")), "hash").where("_among").drop("_among")


def _near(step: Column, edits: Column, line: str, other: str) -> Column:
    """Whether two lines, each a struct of line and words, are within ``edits`` edits."""
    by_words = [
        (edits == k) & (F.levenshtein(f"{line}.words", f"{other}.words", k) >= 0) for k in range(1, MOST_EDITS + 1)
    ]
    by_chars = F.levenshtein(f"{line}.line", f"{other}.line", 1) >= 0
    return F.when(step == 10, by_chars).otherwise(reduce(Column.__or__, by_words))


def later_near_lines(distinct: DataFrame, scratch: Scratch) -> DataFrame:
    """The ids of lines that have a near line before them. ``distinct`` has a row for each line:
    id, first (its place), words (a character each, if it has enough) and line (if it has few words).
    The result reads tables in ``scratch``.

    Most near lines are near the earliest line under one of their keys, so each is compared with
    those first. Only lines that this leaves open meet all earlier lines under their keys. Both
    steps ask whether there is a near line, so large groups never become pairs."""
    keys = _segment_keys(distinct)
    shared = scratch.store(keys.groupBy("key").count().where("count > 1").select("key"))
    meeting = among(keys, F.col("key"), shared, "key").where("_among").drop("_among")
    meeting = scratch.store(meeting.join(shared, "key", "left_semi"))
    earliest = meeting.groupBy("key").agg(F.min("first").alias("earliest"))
    later = meeting.join(earliest, "key").where("earliest < first")
    texts = distinct.select("id", "first", F.struct("line", F.col("words").cast("string").alias("words")).alias("text"))

    tries = scratch.store(later.groupBy("id", "step", "earliest").agg(F.max("edits").alias("edits")))
    leaders = _texts_of(texts, "first", tries, "earliest").select(F.col("first").alias("earliest"), F.col("text").alias("other"))
    tries = tries.join(_texts_of(texts, "id", tries, "id").select("id", "text"), "id")
    found = tries.join(leaders, "earliest").where(_near(F.col("step"), F.col("edits"), "text", "other"))
    found = scratch.store(found.select("id").distinct())

    undecided = scratch.store(later.drop("earliest").join(found, "id", "left_anti"))
    segments = scratch.store(meeting.where("is_segment").join(undecided.select("key").distinct(), "key", "left_semi"))
    # Keys that very many lines share are split by length, 16 places at a time.
    ranges = F.expr("sequence(floor((length - edits) / 16), floor((length + edits) / 16))")
    others = _texts_of(texts, "id", segments, "id").select("id", F.col("text").alias("other"))
    segments = segments.join(others, "id").select(
        "key", F.explode(ranges).alias("range"), F.col("length").alias("other_length"), F.col("first").alias("before"), "other"
    )
    probes = undecided.join(_texts_of(texts, "id", undecided, "id").select("id", "text"), "id").withColumn("range", F.floor(F.col("length") / 16))
    same = (probes["key"] == segments["key"]) & (probes["range"] == segments["range"])
    like = (F.col("before") < F.col("first")) & (F.abs(F.col("length") - F.col("other_length")) <= F.col("edits"))
    rest = probes.join(segments, same & like & _near(F.col("step"), F.col("edits"), "text", "other"), "left_semi")
    return found.unionAll(rest.select("id").distinct())


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number as ``removed_lines``.

    A line goes when an equal or near line comes before it: in a document of smaller id, or
    further up in the same one. Near lines differ in one character, or in at most one word for
    every eight of the shorter line, and five in all; words are what stands between spaces, and
    one is inserted, removed or replaced. Lines under ``min_chars`` characters always stay. A null
    text stays null; a text whose lines all went is empty. Rows without an id come last. Repeated
    rows count as one document and get the same text; documents that share an id but not their
    text are told apart by it. All other columns are kept, but for one named removed_lines.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("removed_lines")
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    # The caller's columns travel as one, so none of them can clash with those made here.
    keyed = docs.select(F.struct("*").alias("row"), order.alias("doc"), F.xxhash64(text).alias("same"), F.col(text).alias("text"))
    lines = keyed.select("doc", "same", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("place", _places(docs, doc_id))
    long = lines.where(F.length("line") >= min_chars).withColumn("id", F.unhex(F.md5("line")))

    coded = long.select("id", "place", "line", _word_codes(F.col("line")).alias("words")).withColumn("n_words", _n_words(F.col("words")))
    forms = coded.select(
        "id", "place",
        F.when(F.col("n_words") >= WORDS_PER_EDIT, F.col("words")).alias("words"),
        # With more words, any edited character is covered by word edits.
        F.when(F.col("n_words") <= 2 * WORDS_PER_EDIT, F.col("line")).alias("line"),
    )
    # All forms follow from the line. As grouping columns they are hashed; as aggregates they would be sorted.
    scratch = Scratch(docs.sparkSession)
    distinct = forms.groupBy("id", "words", "line").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    distinct = scratch.store(distinct.select("id", "words", "line", "first", (F.col("first") < F.col("last")).alias("repeated")))

    # Most lines stand once and are near none: they are left out before the places of the others are shuffled.
    near = later_near_lines(distinct, scratch).withColumn("near", F.lit(True))
    going = distinct.select("id", "first", "repeated").join(near, "id", "left").where("repeated OR near")
    going = scratch.store(going.select("id", F.when(F.col("near").isNull(), F.col("first")).alias("stays")))
    stands = among(long.select("doc", "same", "at", "id", "place"), F.xxhash64("id"), going.select(F.xxhash64("id").alias("hash")), "hash")
    gone = stands.where("_among").join(going, "id").where(~F.coalesce(F.col("stays") == F.col("place"), F.lit(False)))
    gone = gone.groupBy("doc", "same").agg(F.collect_set("at").alias("gone")).checkpoint()
    scratch.remove()

    # Only documents that lose a line meet its place; the others pass as they are.
    keyed = among(keyed, F.col("same"), gone, "same")
    left = keyed.where("NOT _among").withColumn("removed", F.lit(0))
    cut = keyed.where("_among").join(gone, ["doc", "same"], "left")

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(F.transform(stay, lambda at: F.get(lines, at)), "\n")

    # As an element of an array, the split text is computed once for all of its lines.
    text_left = F.get(F.transform(F.array(F.split("text", "\n")), rest), F.lit(0))
    cut = cut.withColumn("removed", F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")))
    cut = cut.withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(text_left))
    columns = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    columns.append(F.col("removed").alias("removed_lines"))
    return left.select(columns).unionAll(cut.select(columns))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document has."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
