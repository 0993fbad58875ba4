"""What a listener may want to hear next: the following song of a session, and unplayed
songs by matrix factorisation. Both learn from the plays that the mobile app reports."""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.ordering import place_in_order
from encore.operators.ranking import global_row_number
from encore.plans.models import hit_rate, popular_unplayed
from encore.session import ensure_checkpoint_dir
from encore.sources import landed

log = logging.getLogger(__name__)

SONG = ["song", "artist"]


def numbered_songs(plays: DataFrame) -> DataFrame:
    """(song, artist, item): each song with its place in the order of plays, from 1 for the most played."""
    counts = plays.groupBy(*SONG).agg(F.count(F.lit(1)).alias("n"))
    return global_row_number(counts, [F.desc("n"), F.asc("song"), F.asc("artist")], "item").select(*SONG, "item").checkpoint()


def hits(guesses: DataFrame, plays: DataFrame, key: list[str]) -> float:
    """The share of ``plays`` whose song is among their guesses."""
    found = plays.join(guesses.select(*key, *SONG, F.lit(1).alias("hit")), [*key, *SONG], "left")
    n, right = found.agg(F.count(F.lit(1)), F.count("hit")).first()
    return right / n if n else 0.0


# ----- next song -----------------------------------------------------------------
def split_sessions(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, held out): sessions that start in the last fifth of the time covered are held out."""
    starts = plays.groupBy("sessionId").agg(F.min("ts").alias("start"))
    first, last = plays.agg(F.min("ts"), F.max("ts")).first()
    late = (F.col("start") - F.lit(first)) * 5 >= F.lit((last or 0) - (first or 0)) * 4
    marked = plays.join(starts.select("sessionId", late.alias("late")), "sessionId")
    return marked.where("NOT late").drop("late"), marked.where("late").drop("late")


# A play becomes one row for each song before it, and hundreds of votes. Tasks get at most about so many plays, since
# their size in bytes says little about what becomes of them.
PLAYS_PER_TASK = 50_000
GUESSED_PER_TASK = 2_000


def _tasks(n_plays: int, per_task: int) -> int:
    return n_plays // per_task + 1


def with_earlier_songs(plays: DataFrame, lags: int, tasks: int) -> DataFrame:
    """Each play with the ``item`` played 1 to ``lags`` plays before it in its session, one row for each of them.
    Sessions are spread over ``tasks`` tasks."""
    plays = plays.select("play_id", "sessionId", "itemInSession", "item").repartition(tasks, "sessionId")
    order = Window.partitionBy("sessionId").orderBy("itemInSession", "play_id")
    earlier = [F.struct(F.lit(k).alias("lag"), F.lag("item", k).over(order).alias("before")) for k in range(1, lags + 1)]
    found = plays.withColumn("at", F.row_number().over(order)).where("sessionId IS NOT NULL").withColumn("earlier", F.array(*earlier))
    return found.where("at > 1").select("play_id", "sessionId", "item", F.inline("earlier"))


def next_songs(training: DataFrame, held_out: DataFrame, k: int = 5, lags: int = 5, successors: int = 100, prior: float = 10.0) -> DataFrame:
    """(play_id, session_id, rank, song, artist): ``k`` guesses for every play but the first of its session.

    Each of the last ``lags`` songs votes for the songs that followed it at that distance in training sessions, in
    proportion to how often each did; a vote counts half as much as that of the song after it, and less
    for songs seen fewer than ``prior`` times or so. The model keeps the ``successors`` most frequent followers of a
    song and distance. The most played songs break ties and fill up what is missing.
    """
    songs = numbered_songs(training)
    n_asked = held_out.count()
    tasks = _tasks(training.count(), PLAYS_PER_TASK)
    pairs = with_earlier_songs(training.join(songs, SONG), lags, tasks).where("before IS NOT NULL")
    counts = pairs.repartition(tasks, "lag", "before").groupBy("lag", "before", "item").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("lag", "before").agg(F.sum("c").alias("total"))
    best = Window.partitionBy("lag", "before").orderBy(F.desc("c"), "item")
    model = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= successors).join(totals, ["lag", "before"])
    vote = F.col("c") / (F.col("total") + prior) * F.pow(F.lit(0.5), F.col("lag") - 1)
    model = model.select("lag", "before", F.col("item").alias("guess"), vote.alias("vote"))

    asked = with_earlier_songs(held_out.join(songs, SONG, "left"), lags, _tasks(n_asked, PLAYS_PER_TASK))
    votes = asked.join(model, ["lag", "before"]).select("play_id", "sessionId", "guess", "vote")
    common = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(k).cast("bigint")))
    votes = votes.unionAll(asked.where("lag = 1").select("play_id", "sessionId", common, F.lit(0.0)))
    votes = votes.repartition(_tasks(n_asked, GUESSED_PER_TASK), "play_id")  # before they are added up, not after
    scored = votes.groupBy("play_id", "sessionId", "guess").agg(F.sum("vote").alias("score"))
    order = Window.partitionBy("play_id").orderBy(F.desc(F.round("score", 12)), "guess")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = top.join(songs, F.col("guess") == F.col("item"))
    return named.select("play_id", F.col("sessionId").alias("session_id"), "rank", *SONG)


def next_song_shares(guesses: DataFrame, training: DataFrame, held_out: DataFrame, k: int = 5) -> tuple[float, float]:
    """The share of held-out plays guessed right: by the model, and by naming the ``k`` most played songs."""
    asked = held_out.join(guesses.select("play_id").distinct(), "play_id", "left_semi")
    popular = numbered_songs(training).where(F.col("item") <= k)
    return hits(guesses, asked, ["play_id"]), hits(popular, asked, [])


def next_song_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five guesses for each following song of the held-out sessions; logs how many were right,
    next to always naming the five most played songs."""
    plays = landed.read_table(spark, source_dir, "app_plays")
    training, held_out = split_sessions(plays)
    guesses = next_songs(training, held_out).checkpoint()
    model, popular = next_song_shares(guesses, training, held_out)
    log.warning("next song among five guesses: %.4f of held-out plays; five most played songs: %.4f", model, popular)
    return guesses


# ----- unplayed songs --------------------------------------------------------------
def split_plays(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history, held out): the first four fifths of each user's plays in time, rounded up, and the rest."""
    sizes = plays.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    placed = place_in_order(plays, ["userId"], "ts", 3_600_000, ["play_id"], "place").join(sizes, "userId")
    early = F.col("place") <= F.ceil(F.col("n") * 4 / 5)
    return placed.where(early).drop("place", "n"), placed.where(~early).drop("place", "n")


def factorised_unplayed(history: DataFrame, k: int = 10, rank: int = 8, reg: float = 1.0, alpha: float = 3.0, seed: int = 1) -> DataFrame:
    """(user_id, rank, song, artist, score): the ``k`` songs with the highest product of user and song
    vector among those that the user has not played.

    The vectors come from alternating least squares on play counts as implicit feedback. Users
    are asked for ``k`` songs more than they have played, in groups of about equal numbers, so that removing the
    played ones leaves enough.
    """
    songs = numbered_songs(history)
    users = global_row_number(history.select("userId").distinct(), [F.asc("userId")], "user").checkpoint()
    counts = history.groupBy("userId", *SONG).agg(F.count(F.lit(1)).cast("float").alias("n"))
    counts = counts.join(songs, SONG).join(users, "userId").select(F.col("user").cast("int"), F.col("item").cast("int"), "n").checkpoint()
    if counts.isEmpty():
        return history.sparkSession.createDataFrame([], "user_id bigint, rank int, song string, artist string, score double")
    als = ALS(userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=rank, regParam=reg, alpha=alpha, seed=seed)
    model = als.fit(counts)
    played = counts.groupBy("user").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size"))
    found = None
    for size in sorted(r[0] for r in played.select("size").distinct().collect()):  # 30 groups at most
        some = model.recommendForUserSubset(played.where(F.col("size") == size), k + 2**size)
        found = some if found is None else found.unionAll(some)
    unplayed = found.select("user", F.inline("recommendations")).join(counts.select("user", "item"), ["user", "item"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    top = unplayed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(songs, "item").join(users, "user").select(
        F.col("userId").alias("user_id"), "rank", *SONG, F.col("rating").cast("double").alias("score")
    )


def song_recommendations_als(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten unplayed songs for each listener of the mobile app by matrix factorisation; logs the share of
    later plays that they hit, next to that of the most played songs the listener had not played."""
    ensure_checkpoint_dir(spark)
    history, held_out = split_plays(landed.read_table(spark, source_dir, "app_plays"))
    history = history.checkpoint()
    found = factorised_unplayed(history).checkpoint()
    model, popular = (hit_rate(r, held_out.withColumnRenamed("userId", "user")) for r in (found, popular_unplayed(history.withColumnRenamed("userId", "user"))))
    log.warning("later plays hit by ten recommendations: %.4f; by the most played songs, as song_recommendations "
                "picks them: %.4f", model, popular)
    return found
