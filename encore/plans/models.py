"""Models over listening behaviour: artist graph rank, churn, recommendations,
listener segments and next-song prediction. All training runs in Spark
(MLlib or iterative DataFrame jobs)."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timestamps import ntz_epoch_seconds
from encore.operators.star import NEXT_SONG
from encore.plans.reports import session_play_pairs
from encore.session import ensure_checkpoint_dir
from encore.sources import landed

log = logging.getLogger(__name__)


# ----- artist rank ---------------------------------------------------------------
def artist_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """(src, dst, weight): consecutive plays in a session by different non-NULL artists."""
    pp = session_play_pairs(spark, source_dir)
    e = pp.where(
        F.col("artist").isNotNull() & F.col("prev_artist").isNotNull() & (F.col("artist") != F.col("prev_artist"))
    )
    return e.groupBy(F.col("prev_artist").alias("src"), F.col("artist").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 400, checkpoint_every: int = 10) -> DataFrame:
    """Weighted PageRank: (node, rank), ranks summing to 1.

    Each edge passes rank in proportion to its weight over the source's
    out-weight; nodes without out-edges spread their rank evenly. Iterates
    until the L1 change is below ``tol``. Each iteration is one join of the
    edges with the current ranks, one aggregation, and one small action that
    returns both the change and the rank held by nodes without out-edges
    (spread evenly in the next iteration). Ranks are materialised every
    iteration, so joins see their real size, and a reliable checkpoint
    every few iterations cuts the lineage.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank")).limit(0)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    node_table = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")
    ).checkpoint()
    ranks = node_table.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = node_table.where(~F.col("has_out")).count() / n
    cached = None
    for i in range(max_iter):
        contrib = links.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("c")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        # Built from the fixed node table, so the previous ranks appear once
        # in the new plan and the plan grows linearly between checkpoints.
        new = node_table.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.cache()
        stats = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        if cached is not None:
            cached.unpersist()
        cached = new
        ranks = new.select("node", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iter} iterations")
    return ranks.select("node", "rank")


def artist_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted PageRank of artists on the graph of consecutive plays between them."""
    from encore.plans.reports import plays

    nodes = plays(spark, source_dir, ["artist"]).where(F.col("artist").isNotNull()).select(
        F.col("artist").alias("node")
    ).distinct()
    ranks = pagerank(nodes, artist_edges(spark, source_dir))
    return ranks.select(F.col("node").alias("artist"), "rank")


# ----- per-user activity profile ----------------------------------------------
PROFILE_PAGES = (
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Downgrade", "Upgrade", "Help", "Settings", "Error", "Home", "Logout",
)
CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")


def _rate_name(page: str) -> str:
    return "rate_" + page.lower().replace(" ", "_")


def user_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user (userId not ''): activity volume, page rates, paid share,
    sessions and active span, from events before any cancellation pages.

    Only aggregations, so a very active user is combined map-side.
    """
    ev = landed.listen_events(spark, source_dir).where(F.col("userId") != F.lit(""))
    label = ev.groupBy("userId").agg(
        F.max(F.when(F.col("page") == F.lit("Cancellation Confirmation"), 1).otherwise(0)).alias("label")
    )
    usable = ev.where(~F.col("page").isin(*CANCEL_PAGES) & (F.col("auth") != F.lit("Cancelled")))
    n = F.count(F.lit(1))
    aggs = [n.cast("double").alias("events")]
    aggs += [(F.count(F.when(F.col("page") == F.lit(p), 1)) / n).alias(_rate_name(p)) for p in PROFILE_PAGES]
    aggs += [
        F.avg(F.when(F.col("level") == F.lit("paid"), 1.0).otherwise(0.0)).alias("paid_share"),
        F.count_distinct("sessionId").cast("double").alias("sessions"),
        ((F.max("ts") - F.min("ts")) / F.lit(86_400_000.0)).alias("span_days"),
        F.avg(F.when(F.col("page") == F.lit(NEXT_SONG), F.col("length"))).alias("mean_length"),
    ]
    prof = usable.groupBy("userId").agg(*aggs).withColumn(
        "events_per_session", F.col("events") / F.greatest(F.col("sessions"), F.lit(1.0))
    )
    out = label.join(prof, "userId", "left").na.fill(0.0)
    return out.withColumn("user_id", F.col("userId").cast("int")).drop("userId")


def profile_features() -> list[str]:
    return ["events", "paid_share", "sessions", "span_days", "mean_length", "events_per_session"] + [
        _rate_name(p) for p in PROFILE_PAGES
    ]


# ----- churn ----------------------------------------------------------------------
def churn_scores(spark: SparkSession, source_dir: str) -> tuple[DataFrame, float | None]:
    """Train a logistic regression on users with user_id mod 5 <> 0 and score every user.

    Returns (user_id, label, probability) and the area under the ROC curve
    on the held-out users (None when they hold only one label).
    """
    prof = user_profiles(spark, source_dir).cache()
    assembler = VectorAssembler(inputCols=profile_features(), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                            maxIter=200)
    train = prof.where(F.pmod(F.col("user_id"), F.lit(5)) != 0)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(prof).select(
        "user_id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability").getItem(1).alias("probability"),
    )
    held = scored.where(F.pmod(F.col("user_id"), F.lit(5)) == 0)
    labels = {r["label"] for r in held.select("label").distinct().collect()}
    auc = None
    if len(labels) == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                            metricName="areaUnderROC").evaluate(
            held.withColumn("label", F.col("label").cast("double"))
        )
    return scored, auc


def churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn probability for every user, trained on users with user_id mod 5 <> 0;
    the held-out area under the ROC curve is logged."""
    scored, auc = churn_scores(spark, source_dir)
    log.warning("churn model: held-out area under ROC = %s", auc)
    return scored


# ----- recommendations -----------------------------------------------------------
def history_split(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(history, held_out) plays of users: a user's plays before their
    80th-percentile play time are history, the later ones are held out."""
    from encore.plans.reports import plays

    p = plays(spark, source_dir, ["song", "artist"]).where(F.col("user").isNotNull()).withColumn(
        "sec", ntz_epoch_seconds("t")
    )
    cut = p.groupBy("user").agg(F.percentile_approx("sec", 0.8, 10_000).alias("cut"))
    split = p.join(cut, "user")
    return split.where(F.col("sec") < F.col("cut")), split.where(F.col("sec") >= F.col("cut"))


def popular_unplayed(history: DataFrame, k: int = 10) -> DataFrame:
    """For every user with history: the ``k`` most played songs (by all users'
    history plays) that the user has not played, with score = that play count.

    Songs are numbered once by popularity; a user needs only the first
    ``k + h`` numbers, ``h`` being how many distinct songs they played, so
    candidates grow with the user's own history, never with users x songs.
    """
    from encore.operators.ranking import global_row_number

    pop = history.groupBy("song", "artist").agg(F.count(F.lit(1)).cast("double").alias("score"))
    ranked = global_row_number(
        pop, [F.col("score").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last()], "pos"
    )
    songs = ranked.select("song", "artist", "pos")
    played = history.select("user", "song", "artist").distinct().alias("h").join(
        songs.alias("r"),
        F.col("h.song").eqNullSafe(F.col("r.song")) & F.col("h.artist").eqNullSafe(F.col("r.artist")),
    ).select("h.user", "r.pos")
    per_user = played.groupBy("user").agg(F.count(F.lit(1)).alias("h"))
    cand = per_user.select("user", F.explode(F.sequence(F.lit(1).cast("bigint"), (F.col("h") + k).cast("bigint"))).alias("pos"))
    cand = cand.join(played.select("user", "pos"), ["user", "pos"], "left_anti")
    w = Window.partitionBy("user").orderBy("pos")
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(ranked, "pos").select(
        F.col("user").cast("int").alias("user_id"), F.col("rank").cast("int"), "song", "artist", "score"
    )


def hit_rate(recs: DataFrame, held_out: DataFrame) -> float:
    """Share of held-out plays whose (song, artist) is among the user's recommendations."""
    r = recs.select(F.col("user_id").alias("u"), "song", "artist", F.lit(1).alias("hit"))
    h = held_out.select(F.col("user").cast("int").alias("u"), "song", "artist")
    stats = h.join(r, ["u", "song", "artist"], "left").agg(
        F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits")
    ).first()
    return (stats["hits"] / stats["n"]) if stats["n"] else 0.0


def song_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten unplayed songs per listener, trained on each user's earlier 80% of plays."""
    history, _ = history_split(spark, source_dir)
    return popular_unplayed(history, 10)


# ----- listener segments -----------------------------------------------------------
def user_listen_clusters(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Listening-behaviour segments: k-means on standardised per-user activity profiles."""
    prof = user_profiles(spark, source_dir)
    assembler = VectorAssembler(inputCols=profile_features(), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, km]).fit(prof)
    return model.transform(prof).select(
        "user_id", F.col("cluster").cast("int"), "events", "sessions", "paid_share",
        F.col("rate_nextsong").alias("play_share"), F.col("rate_thumbs_down").alias("thumbs_down_rate"),
    )


# ----- next song ----------------------------------------------------------------------
SONG = ["song", "artist"]
PREV = ["prev_song", "prev_artist"]


def next_song_scores(pairs: DataFrame, k: int = 5, beta: float = 1000.0) -> DataFrame:
    """Top-``k`` next songs for every song, from (previous play, play) pairs.

    P(next | prev) = (c(prev, next) + beta * p(next)) / (c(prev) + beta):
    the successors counted after ``prev``, backed off to how often each song
    is played next at all (``p``). Songs never seen after ``prev`` score in
    the order of ``p`` alone, so the exact top-``k`` lies among the seen
    successors and the ``k + o`` most played songs, ``o`` being the number
    of distinct seen successors; candidates grow with the pairs, never with
    songs x songs.
    """
    from encore.operators.ranking import global_row_number

    counts = pairs.groupBy(*PREV, *SONG).agg(F.count(F.lit(1)).alias("c")).cache()
    per_prev = counts.groupBy(*PREV).agg(F.sum("c").alias("total"), F.count(F.lit(1)).alias("o"))
    pop = counts.groupBy(*SONG).agg(F.sum("c").alias("n"))
    total_pairs = pop.agg(F.sum("n")).first()[0] or 0
    ranked = global_row_number(
        pop, [F.col("n").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last()], "pos"
    )
    ranked = ranked.checkpoint()
    # Next songs go by their place in this order; their names follow once each pair of songs is there once.
    walk = per_prev.select(*PREV, F.explode(F.sequence(F.lit(1).cast("bigint"), (F.col("o") + k).cast("bigint"))).alias("pos"))
    popular = walk.where(F.col("pos") <= ranked.count()).withColumn("c", F.lit(0).cast("bigint"))
    seen = counts.alias("a").join(
        ranked.alias("r"), [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in SONG]
    ).select(*PREV, "pos", "c")
    scored = popular.unionByName(seen).groupBy(*PREV, "pos").agg(F.max("c").alias("c")).join(ranked, "pos")
    scored = scored.alias("s").join(
        per_prev.alias("q"), [F.col(f"s.{c}").eqNullSafe(F.col(f"q.{c}")) for c in PREV]
    ).select("s.*", "q.total")
    prob = (F.col("c") + F.lit(beta) * F.col("n") / F.lit(float(total_pairs))) / (F.col("total") + F.lit(beta))
    w = Window.partitionBy(*PREV).orderBy(
        F.col("probability").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last()
    )
    # The rank filter lets Spark keep only the top rows per song before the shuffle.
    top = scored.withColumn("probability", prob).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(
        F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
        F.col("rank").cast("int"), F.col("song").alias("to_song"), F.col("artist").alias("to_artist"),
        "probability",
    )


def next_song_hit_rate(model: DataFrame, pairs: DataFrame) -> float:
    """Share of (previous play, play) pairs whose play is among the model's
    predictions for the previous song."""
    m = model.select(
        F.col("from_song").alias("prev_song"), F.col("from_artist").alias("prev_artist"),
        F.col("to_song").alias("song"), F.col("to_artist").alias("artist"), F.lit(1).alias("hit"),
    )
    keys = PREV + SONG
    j = pairs.alias("x").join(m.alias("m"), [F.col(f"x.{c}").eqNullSafe(F.col(f"m.{c}")) for c in keys], "left")
    stats = j.agg(F.count(F.lit(1)).alias("n"), F.count("m.hit").alias("hits")).first()
    return stats["hits"] / stats["n"] if stats["n"] else 0.0


def next_song_model(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Next-song model: for each song, the ``k`` songs most likely to be played
    right after it in a session, with their smoothed conditional probability."""
    pairs = session_play_pairs(spark, source_dir).where(F.col("prev_itemInSession").isNotNull())
    return next_song_scores(pairs, k)
