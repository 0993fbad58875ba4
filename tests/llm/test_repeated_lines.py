"""Repeated and near-equal lines against a plain comparison of all lines, on made-up rows."""

from __future__ import annotations

import pathlib
import random

from encore.llm import line_dedup
from encore.session import shared_root


def _distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _near(a: str, b: str) -> bool:
    one, two = a.split(" "), b.split(" ")
    if _distance(one, two) <= min(min(len(one), len(two)) // 8, 5):
        return True
    return abs(len(a) - len(b)) <= 1 and _distance(a, b) <= 1


def _edited(rng: random.Random, line: str) -> str:
    """A copy with up to about a tenth of its words, or one character, changed."""
    if rng.random() < 0.2:
        at = rng.randrange(len(line))
        return line[:at] + rng.choice(["", " ", "q"]) + line[at + rng.randint(0, 1) :]
    words = line.split(" ")
    for _ in range(rng.randint(1, len(words) // 7 + 1)):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.randint(0, 1)] = rng.choice([[], ["other"], ["new"]])
    return " ".join(words)


def test_near_lines_of_every_length_go(spark):
    rng = random.Random(12)
    parts = ["ka", "lo", "mi", "Ten", "é", "ru", "sa", "von"]
    lines = []
    for n in [*range(4, 52), 70, 120] * 2:
        line = " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))
        lines += [line, *[_edited(rng, line) for _ in range(4)]]
    lines += ["same same same same same same same same same", "x" * 60, "x" * 61, " " * 30]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)] + [None, ""]

    seen, expected, near = [], {}, 0
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            repeated = len(line) >= 20 and any(_near(line, s) for s in seen)
            near += repeated and line not in seen
            kept += [] if repeated else [line]
            seen += [line] if len(line) >= 20 else []
        expected[i] = None if text is None else "\n".join(kept)
    assert near > 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == expected


def test_columns_of_any_name_are_kept(spark):
    line = "a line that stands in two documents"
    names = ["doc", "same", "at", "flags", "row", "_lead", "first", "removed"]
    docs = spark.createDataFrame(
        [(i, line, *names) for i in range(2)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names)
    )
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert sorted(tuple(r) for r in found.collect()) == [(0, line, *names, 0), (1, "", *names, 1)]


def test_little_stays_stored(spark):
    """Of what the steps store for each other, only the places of repeated lines are left at the end."""
    root = pathlib.Path(shared_root(spark).removeprefix("file:"))
    rng = random.Random(5)
    texts = ["\n".join(" ".join(str(rng.random()) for _ in range(9)) for _ in range(5)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = {f for f in root.rglob("*") if f.is_file()}
    found = line_dedup.remove_repeated_lines(docs)
    stored = sum(f.stat().st_size for f in root.rglob("*") if f.is_file() and f not in before)
    assert found.where("removed_lines = 0").count() == 400
    assert stored < sum(map(len, texts)) / 10


def test_ids_of_any_size_keep_the_order(spark):
    """Ids that leave no room for a line's number in 64 bits, and rows without an id. The texts are made up."""
    line = "a line that stands in every one of these documents"
    for ids in ([-(1 << 63), -5, 7, (1 << 63) - 2, None], [-5, 0, 7, (1 << 32) - 2, None]):
        texts = [f"{line}\n{line}\n{i}" for i in range(len(ids))]
        docs = spark.createDataFrame(list(zip(ids, texts))[::-1], "doc_id long, text string")
        found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_repeated_lines(docs).collect()}
        assert found == {i: (f"{line}\n0", 1) if n == 0 else (str(n), 2) for n, i in enumerate(ids)}


def test_keys_are_cut_from_codes_of_one_width(spark):
    """Each word takes the same number of bytes, whatever its length, and the codes are text."""
    words = ["", "a", "é", "word", "x" * 500, *(str(i) for i in range(2000))]
    docs = spark.createDataFrame([(" ".join(words),)], "line string")
    codes = docs.select(line_dedup._word_codes(docs["line"]).alias("codes")).first()["codes"]
    assert len(codes) == line_dedup.CODE_BYTES * len(words) and len(codes.decode()) == len(words)
