"""Models, estimates and samples against brute force, exact counts and
held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from encore.plans import approx, models, reports
from encore.plans.reports import plays


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0)]
    nodes = ["a", "b", "c", "d", "e"]  # e has no edges, c and e... e dangles
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r["node"]: r["rank"] for r in models.pagerank(n, e).collect()}
    idx = {x: i for i, x in enumerate(nodes)}
    m = np.zeros((5, 5))
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(5, 0.2)
    for _ in range(1000):
        dangling = sum(r[idx[x]] for x in nodes if out[x] == 0)
        r = 0.15 / 5 + 0.85 * (m @ r + dangling / 5)
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_artist_rank_sums_to_one(spark, sf0001):
    ranks = models.artist_rank(spark, sf0001)
    total, n = ranks.agg(F.sum("rank"), F.count("*")).first()
    nodes = plays(spark, sf0001, ["artist"]).where(F.col("artist").isNotNull()).select("artist").distinct().count()
    assert abs(total - 1.0) < 1e-6 and n == nodes


def test_churn_model_held_out_auc(spark):
    import os
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored, auc = models.churn_scores(spark, sf01)
    assert auc is not None and auc >= 0.75
    rows = scored.collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert len({r["user_id"] for r in rows}) == len(rows)


def test_recommendations_laws_and_quality(spark, sf001):
    history, held = models.history_split(spark, sf001)
    recs = models.popular_unplayed(history, 10)
    r = recs.collect()
    hist = defaultdict(set)
    for h in history.select("user", "song", "artist").collect():
        hist[int(h["user"])].add((h["song"], h["artist"]))
    by_user = defaultdict(list)
    for x in r:
        by_user[x["user_id"]].append(x)
    assert set(by_user) == set(hist)
    for u, xs in by_user.items():
        xs.sort(key=lambda x: x["rank"])
        assert [x["rank"] for x in xs] == list(range(1, len(xs) + 1))
        songs = [(x["song"], x["artist"]) for x in xs]
        assert len(set(songs)) == len(songs) and not (set(songs) & hist[u])
        assert all(a["score"] >= b["score"] for a, b in zip(xs, xs[1:]))
    # Baseline: the ten most played history songs each user has not played.
    pop = Counter((h["song"], h["artist"]) for h in history.select("song", "artist").collect())
    order = sorted(pop, key=lambda s: (-pop[s], s[0] is None, s[0] or "", s[1] is None, s[1] or ""))
    baseline = {u: set([s for s in order if s not in hist[u]][:10]) for u in hist}
    held_rows = [(int(h["user"]), (h["song"], h["artist"])) for h in held.collect()]
    ours = {u: {(x["song"], x["artist"]) for x in xs} for u, xs in by_user.items()}
    ours_hits = sum(1 for u, s in held_rows if s in ours.get(u, set()))
    base_hits = sum(1 for u, s in held_rows if s in baseline.get(u, set()))
    assert ours_hits >= base_hits
    assert abs(models.hit_rate(recs, held) - ours_hits / len(held_rows)) < 1e-12


def test_listener_estimates_within_five_percent(spark, sf001):
    est = approx.approx_listeners_per_song(spark, sf001)
    exact = plays(spark, sf001, ["song", "artist"]).groupBy("song", "artist").agg(
        F.count_distinct("user").alias("n"))
    j = est.join(exact, [est["song"].eqNullSafe(exact["song"]), est["artist"].eqNullSafe(exact["artist"])])
    rows = j.select("listeners_est", "n").collect()
    assert len(rows) == est.count() == exact.count()
    assert all(abs(r["listeners_est"] - r["n"]) <= 0.05 * r["n"] for r in rows)


def test_session_quantiles_rank_error(spark, sf001):
    got = {r["q"]: r["seconds"] for r in approx.approx_session_quantiles(spark, sf001).collect()}
    s = reports.user_sessions(spark, sf001).select(
        F.timestamp_diff("SECOND", F.col("started"), F.col("ended")).alias("d")
    )
    d = sorted(r["d"] for r in s.collect())
    n = len(d)
    for q, v in got.items():
        lo = sum(1 for x in d if x < v)
        hi = sum(1 for x in d if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_songs_bounds(spark, sf001):
    got = {(r["song"], r["artist"]): r["plays_est"] for r in approx.approx_heavy_songs(spark, sf001).collect()}
    exact = {(r["song"], r["artist"]): r["n"] for r in plays(spark, sf001, ["song", "artist"]).groupBy(
        "song", "artist").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    for k, n in exact.items():
        if n >= 0.002 * total:
            assert k in got
        if n < 0.001 * total:
            assert k not in got
    assert all(abs(got[k] - exact[k]) <= 0.0005 * total for k in got)


def test_stratified_sample_laws(spark, sf001):
    s1 = approx.sample_plays_by_level(spark, sf001, seed=11)
    s2 = approx.sample_plays_by_level(spark, sf001, seed=11)
    a, b = sorted(map(str, s1.collect())), sorted(map(str, s2.collect()))
    assert a == b and len(a) == len(set(a))
    assert s1.where(F.col("page") != "NextSong").count() == 0
    ev = spark.read.parquet(f"{sf001}/listen_events.parquet")
    per_level = {r["level"]: r["n"] for r in ev.where("page = 'NextSong'").distinct().groupBy("level").agg(
        F.count("*").alias("n")).collect()}
    got = {r["level"]: r["n"] for r in s1.groupBy("level").agg(F.count("*").alias("n")).collect()}
    for level, n in per_level.items():
        k = got.get(level, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_listener_segments(spark, sf001):
    a = {r["user_id"]: r["cluster"] for r in models.user_listen_clusters(spark, sf001).collect()}
    b = {r["user_id"]: r["cluster"] for r in models.user_listen_clusters(spark, sf001).collect()}
    users = {r["u"] for r in spark.read.parquet(f"{sf001}/listen_events.parquet").where("userId <> ''").select(
        F.col("userId").cast("int").alias("u")).distinct().collect()}
    assert set(a) == users and a == b
    assert set(a.values()) <= set(range(4)) and len(set(a.values())) >= 2


def test_next_song_model_is_exact_top_k(spark, sf0001):
    beta, k = 1000.0, 5
    pairs = reports.session_play_pairs(spark, sf0001).where("prev_itemInSession IS NOT NULL")
    rows = models.next_song_scores(pairs, k, beta).collect()
    by_from = defaultdict(list)
    for r in rows:
        by_from[(r["from_song"], r["from_artist"])].append(r)
    follow = defaultdict(Counter)
    for p in pairs.collect():
        follow[(p["prev_song"], p["prev_artist"])][(p["song"], p["artist"])] += 1
    pop = Counter()
    for c in follow.values():
        pop.update(c)
    n = sum(pop.values())
    assert set(by_from) == set(follow)
    for prev, counter in follow.items():
        total = sum(counter.values())
        scores = {s: (counter[s] + beta * pop[s] / n) / (total + beta) for s in pop}
        best = sorted(scores, key=lambda s: (-scores[s], s[0] is None, s[0] or "", s[1] is None, s[1] or ""))[:k]
        got = sorted(by_from[prev], key=lambda r: r["rank"])
        assert [(r["to_song"], r["to_artist"]) for r in got] == best
        assert all(abs(r["probability"] - scores[(r["to_song"], r["to_artist"])]) < 1e-12 for r in got)


def test_next_song_back_off_helps_on_held_out_sessions(spark):
    import os
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pairs = reports.session_play_pairs(spark, sf01).where("prev_itemInSession IS NOT NULL")
    train = pairs.where(F.pmod("sessionId", F.lit(5)) != 0)
    test = pairs.where(F.pmod("sessionId", F.lit(5)) == 0)
    backed_off = models.next_song_hit_rate(models.next_song_scores(train, 5, 1000.0), test)
    counts_only = models.next_song_hit_rate(models.next_song_scores(train, 5, 1e-9), test)
    assert backed_off >= counts_only


def test_next_songs_meet_their_counts_without_a_join_of_all_pairs(spark):
    # Made-up plays: what follows "a", and a song without a name.
    pairs = [("a", "x", "b", "x"), ("a", "x", "b", "x"), ("a", "x", None, "x"), ("b", "x", "a", "x"), (None, "x", "a", "x")]
    pairs = spark.createDataFrame(pairs, "prev_song string, prev_artist string, song string, artist string")
    found = models.next_song_scores(pairs, k=2, beta=1.0)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3
    rows = {(r["from_song"], r["rank"]): (r["to_song"], round(r["probability"], 6)) for r in found.collect()}
    assert rows == {("a", 1): ("b", 0.6), ("a", 2): (None, 0.3), ("b", 1): ("a", 0.7), ("b", 2): ("b", 0.2),
                    (None, 1): ("a", 0.7), (None, 2): ("b", 0.2)}
