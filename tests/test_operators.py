"""Operators against brute-force Python versions on small rows the tests build,
including hot groups, ties, NULLs and repeated rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from encore.operators import repeated_text
from encore.operators.dedupe import distinct_rows
from encore.operators.ordering import previous_in_order
from encore.operators.pairs import pair_counts
from encore.operators.ranking import global_row_number
from encore.operators.sessions import gap_sessions
from encore.plans import reports, staging
from encore.sources import files


def _events(seed=1, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = 0 if rnd.random() < 0.4 else rnd.randint(1, 30)  # group 0 holds 40% of rows
        rows.append((g, rnd.randint(0, 200_000), rnd.choice(["a", "b", "c", None]), i))
    return rows


def test_previous_in_order_matches_sort(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "g int, o bigint, v string, id int")
    out = previous_in_order(df, ["g"], "o", 1000, ["v", "id"], ties=["id"]).collect()
    by_g = defaultdict(list)
    for r in rows:
        by_g[r[0]].append(r)
    expected = {}
    for g, rs in by_g.items():
        rs.sort(key=lambda r: (r[1], r[3]))
        prev = None
        for r in rs:
            expected[r[3]] = (prev[2], prev[3]) if prev else (None, None)
            prev = r
    assert {r["id"]: (r["prev_v"], r["prev_id"]) for r in out} == expected


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for u in range(5):
        t = 0
        for _ in range(400 if u == 0 else 40):
            t += rnd.choice([1, 60, 1799, 1800, 1801, 5000])
            rows.append((u, t, rnd.random() < 0.5))
    df = spark.createDataFrame(rows, "u int, s bigint, p boolean")
    got = sorted(tuple(r) for r in gap_sessions(df, "u", "s", 1800, plays=F.col("p")).collect())
    expected = []
    for u in range(5):
        ev = sorted((r for r in rows if r[0] == u), key=lambda r: r[1])
        cur = None
        for _, s, p in ev:
            if cur is None or s - cur[2] > 1800:
                if cur:
                    expected.append(tuple(cur))
                cur = [u, s, s, 0, 0]
            cur[2] = s
            cur[3] += 1
            cur[4] += int(p)
        expected.append(tuple(cur))
    assert got == sorted(expected)


def test_pair_counts_with_blocks_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(0, f"a{rnd.randint(0, 60)}") for _ in range(500)]  # one big group
    rows += [(g, f"a{rnd.randint(0, 60)}") for g in range(1, 40) for _ in range(rnd.randint(1, 6))]
    rows += [(3, None)]
    df = spark.createDataFrame(rows, "g int, item string")
    got = {(r["item_a"], r["item_b"]): r["groups"] for r in pair_counts(df, "g", "item", block_size=7).collect()}
    sets = defaultdict(set)
    for g, it in rows:
        if it is not None:
            sets[g].add(it)
    expected = Counter()
    for items in sets.values():
        for a, b in combinations(sorted(items), 2):
            expected[(a, b)] += 1
    assert got == dict(expected)


def test_distinct_rows_keeps_one_copy(spark):
    rows = [(1, "x", None), (1, "x", None), (1, None, "x"), (2, "y", "z"), (2, "y", "z"), (2, "y", "w")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    assert distinct_rows(df, ["k"]).count() == 4
    assert distinct_rows(df).count() == 4


def test_global_row_number(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("x"))
    out = global_row_number(df, [F.col("x").desc()], "n").collect()
    assert sorted((r["n"], r["x"]) for r in out) == [(i + 1, 4999 - i) for i in range(5000)]


def test_wide_rows_spread_with_the_input(spark, tmp_path):
    # Made-up events, each there twice, in many files.
    columns = {"ts": "id % 40", "userId": "'1'", "page": "'NextSong'", "song": "if(id % 2 = 0, 'a', null)"}
    events = spark.range(80).selectExpr(*[f"{v} AS {c}" for c, v in columns.items()])
    events.repartition(20).write.parquet(f"{tmp_path}/listen_events.parquet")
    found = staging.dedupe_log_records(spark, str(tmp_path))
    assert found.count() == 40 == found.distinct().count()
    splits = spark.read.parquet(f"{tmp_path}/listen_events.parquet").rdd.getNumPartitions()
    assert found.rdd.getNumPartitions() == 8 * splits > 8
    assert reports.clean_plays(spark, str(tmp_path)).count() == 40


def test_long_texts_travel_as_numbers(spark):
    """Made-up rows come back from pack and unpack as they were, NULLs and repeats included."""
    columns = ["place", "agent"]
    rows = [(i, None if i % 5 == 0 else f"place {i % 3}", None if i % 7 == 0 else "agent " * 40) for i in range(100)]
    df = spark.createDataFrame(rows, "id int, place string, agent string")
    scratch = files.Scratch(spark)
    texts = repeated_text.number_texts(df, columns, scratch)
    packed = repeated_text.pack(df, texts, columns)
    assert max(len(r["place"]) for r in packed.collect()) < 15 and {r["agent"] for r in packed.collect()} == {None}
    assert {r["id"]: tuple(r) for r in repeated_text.unpack(packed, texts, columns).collect()} == {r[0]: r for r in rows}
    scratch.remove()
