"""The seven warehouse tables: columns, types, NOT NULL keys and layout.

Types follow the warehouse DDL the pipeline was designed for: VARCHAR is a
string, INTEGER an int, FLOAT a double, bare DECIMAL a ``decimal(18,0)`` (scale
0, so fractions are rounded half away from zero on load) and TIMESTAMP a
``timestamp_ntz`` holding UTC wall-clock time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEC = T.DecimalType(18, 0)
NTZ = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    not_null: tuple[str, ...] = ()
    sort_key: str | None = None
    bucket_key: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t.simpleString()}" for n, t in self.columns)


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
        ("itemInSession", I), ("lastName", S), ("length", DEC), ("level", S),
        ("location", S), ("method", S), ("page", S), ("registration", D),
        ("sessionId", I), ("song", S), ("status", I), ("ts", S),
        ("userAgent", S), ("userId", I),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        ("num_songs", I), ("artist_id", S), ("artist_latitude", DEC),
        ("artist_longitude", DEC), ("artist_location", S), ("artist_name", S),
        ("song_id", S), ("title", S), ("duration", DEC), ("year", I),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        ("songplay_id", L), ("start_time", NTZ), ("user_id", I), ("level", S),
        ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
        ("user_agent", S),
    ),
    sort_key="start_time",
)

USERS = TableSpec(
    "users",
    (("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    not_null=("user_id",),
    sort_key="user_id",
)

SONGS = TableSpec(
    "songs",
    (("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", DEC)),
    not_null=("song_id",),
    sort_key="song_id",
    bucket_key="artist_id",
)

ARTISTS = TableSpec(
    "artists",
    (("artist_id", S), ("name", S), ("location", S), ("lattitude", DEC), ("longitude", DEC)),
    sort_key="artist_id",
)

TIME = TableSpec(
    "time",
    (
        ("start_time", NTZ), ("hour", I), ("day", I), ("week", I), ("month", S),
        ("year", I), ("weekday", I),
    ),
    not_null=("start_time",),
    sort_key="start_time",
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS) + STAR_TABLES
BY_NAME = {t.name: t for t in ALL_TABLES}

# Order of the row-count report.
COUNT_ORDER = ("songs", "songplays", "artists", "users", "time", "staging_events", "staging_songs")

# Columns of the landed activity log (listen_events), as its JSON records carry them.
LOG_COLUMNS = STAGING_EVENTS.names
# Columns of a landed catalog record (song_records).
SONG_COLUMNS = STAGING_SONGS.names
