"""Expected-result SQL (DuckDB dialect) for the listening reports.

Each constant states one report's result over the landed tables registered
as views under their own names; the tests compare the Spark jobs with it.
"""

from encore.plans.star_sql import FACT_SONGPLAYS, START_TIME, TYPED_EVENTS, TYPED_SONGS

# Distinct song plays with play time t and user u ('' meaning none).
PLAYS = f"""
WITH p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong'),
q AS (SELECT *, {START_TIME} AS t, NULLIF(userId, '') AS u FROM p)
"""

TOP_SONGS = f"""
WITH f AS ({FACT_SONGPLAYS}), c AS (SELECT song_id, count(*) AS plays FROM f GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays
FROM c ORDER BY plays DESC, song_id LIMIT 20
"""

TOP_ARTISTS = PLAYS + """,
c AS (SELECT artist, count(*) AS plays, count(DISTINCT u) AS listeners FROM q
      WHERE artist IS NOT NULL GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays, listeners
FROM c ORDER BY plays DESC, artist LIMIT 20
"""

DAILY_SONG_RANK = PLAYS + """,
d AS (SELECT CAST(t AS DATE) AS day, song, artist, count(*) AS plays FROM q GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, song ASC NULLS LAST,
                                        artist ASC NULLS LAST) AS INTEGER) AS rank FROM d)
SELECT day, rank, song, artist, plays FROM r WHERE rank <= 10
"""

PLAYS_BY_HOUR = PLAYS + """
SELECT CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT u) AS listeners FROM q GROUP BY 1
"""

PLAYS_BY_WEEKDAY = PLAYS + """
SELECT CAST(dayofweek(t) AS INTEGER) AS weekday, level, count(*) AS plays FROM q GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS = f"""
WITH e AS (SELECT *, {START_TIME} AS t FROM listen_events WHERE userId <> '')
SELECT CAST(t AS DATE) AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS listeners
FROM e GROUP BY 1
"""

MONTHLY_ACTIVE_USERS = f"""
WITH e AS (SELECT *, {START_TIME} AS t FROM listen_events WHERE userId <> '')
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, level,
       count(DISTINCT userId) AS users
FROM e GROUP BY 1, 2, 3
"""

PLAYS_BY_LEVEL = PLAYS + """
SELECT CAST(t AS DATE) AS day, level, count(*) AS plays, count(DISTINCT u) AS listeners,
       CAST(sum(CAST(length AS DECIMAL(24,10))) AS DOUBLE) / 3600.0 AS hours
FROM q GROUP BY 1, 2
"""

LISTENING_TIME_PER_USER = PLAYS + """
SELECT CAST(u AS INTEGER) AS user_id, count(*) AS plays, CAST(sum(CAST(length AS DECIMAL(24,10))) AS DOUBLE) AS seconds,
       min(t) AS first_play, max(t) AS last_play
FROM q WHERE u IS NOT NULL GROUP BY 1
"""

USER_SESSIONS = f"""
WITH e AS (SELECT DISTINCT * FROM listen_events), q AS (SELECT *, {START_TIME} AS t FROM e)
SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(min(NULLIF(userId, '')) AS INTEGER) AS user_id,
       min(t) AS started, max(t) AS ended, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       CAST(sum(CAST(length AS DECIMAL(24,10))) FILTER (WHERE page = 'NextSong') AS DOUBLE) AS seconds
FROM q GROUP BY sessionId
"""

SESSION_GAP_SESSIONS = """
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
s AS (SELECT CAST(userId AS INTEGER) AS user_id, CAST(floor(ts / 1000) AS BIGINT) AS sec, page FROM e),
g AS (SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w > 1800 THEN 1 ELSE 0 END AS st
      FROM s WINDOW w AS (PARTITION BY user_id ORDER BY sec)),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY sec
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, make_timestamp(min(sec) * 1000000) AS started, make_timestamp(max(sec) * 1000000) AS ended,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY user_id, sid
"""

UPGRADE_FUNNEL = """
WITH e AS (SELECT userId, ts, page, level FROM listen_events WHERE userId <> ''),
a AS (SELECT userId, min(ts) FILTER (WHERE page = 'Upgrade') AS fu, max(ts) FILTER (WHERE level = 'paid') AS lp
      FROM e GROUP BY userId HAVING min(ts) FILTER (WHERE page = 'Upgrade') IS NOT NULL),
s AS (SELECT a.userId, a.lp, min(e.ts) AS fs FROM a JOIN e ON e.userId = a.userId
      AND e.page = 'Submit Upgrade' AND e.ts > a.fu GROUP BY a.userId, a.lp)
SELECT 1 AS step, 'Upgrade' AS name, (SELECT count(*) FROM a) AS users
UNION ALL SELECT 2, 'Submit Upgrade', (SELECT count(*) FROM s)
UNION ALL SELECT 3, 'paid', (SELECT count(*) FROM s WHERE lp > fs)
"""

RETENTION_COHORTS = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', {START_TIME}) AS DATE) AS week
           FROM listen_events WHERE userId <> ''),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users
FROM w JOIN c USING (userId) GROUP BY 1, 2
"""

AGENT_PLATFORMS = PLAYS + """
SELECT CASE WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad') THEN 'iOS'
            WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS platform,
       count(*) AS plays, count(DISTINCT u) AS listeners
FROM q GROUP BY 1
"""

_SESSION_ORDER = "PARTITION BY sessionId ORDER BY itemInSession, t, song NULLS FIRST, artist NULLS FIRST"

REPEAT_PLAYS = PLAYS + f""",
l AS (SELECT song, artist, lag(song) OVER w AS ps, lag(artist) OVER w AS pa FROM q
      WINDOW w AS ({_SESSION_ORDER}))
SELECT song, artist, count(*) AS replays FROM l WHERE song = ps AND artist = pa GROUP BY 1, 2
"""

SONG_TRANSITIONS = PLAYS + f""",
l AS (SELECT song, artist, lag(song) OVER w AS ps, lag(artist) OVER w AS pa, row_number() OVER w AS rn
      FROM q WINDOW w AS ({_SESSION_ORDER}))
SELECT ps AS from_song, pa AS from_artist, song AS to_song, artist AS to_artist, count(*) AS transitions
FROM l WHERE rn > 1 GROUP BY 1, 2, 3, 4
"""

ARTIST_COOCCURRENCE = PLAYS + """,
s AS (SELECT DISTINCT sessionId, artist FROM q WHERE artist IS NOT NULL)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS sessions
FROM s a JOIN s b ON a.sessionId = b.sessionId AND a.artist < b.artist GROUP BY 1, 2
"""

PLAYS_BY_DECADE = f"""
WITH e AS ({TYPED_EVENTS}), s AS ({TYPED_SONGS}),
f AS (SELECT s.song_id, s.year FROM e JOIN s ON e.song = s.title AND e.artist = s.artist_name
      AND e.length = s.duration WHERE e.page = 'NextSong')
SELECT CAST(CASE WHEN year IS NULL OR year = 0 THEN NULL ELSE year - ((year % 10) + 10) % 10 END AS INTEGER)
       AS decade, count(*) AS plays, count(DISTINCT song_id) AS songs
FROM f GROUP BY 1
"""

ARTIST_GEO_CELLS = """
SELECT CAST(floor(artist_latitude / 10) * 10 AS INTEGER) AS cell_lat,
       CAST(floor(artist_longitude / 10) * 10 AS INTEGER) AS cell_lon,
       count(DISTINCT artist_id) AS artists
FROM song_records
WHERE artist_id IS NOT NULL AND artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
GROUP BY 1, 2
"""

PLAYS_BY_LOCATION = PLAYS + """,
s AS (SELECT u, unnest(list_distinct(string_split(string_split(location, ', ')[-1], '-'))) AS state
      FROM q WHERE contains(location, ', '))
SELECT state, count(*) AS plays, count(DISTINCT u) AS listeners FROM s GROUP BY 1
"""

STREAM_HOURLY_PLAYS = """
WITH q AS (SELECT * FROM listen_events WHERE page = 'NextSong')
SELECT make_timestamp(CAST(floor(ts / 3600000) AS BIGINT) * 3600000000) AS window_start,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM q GROUP BY 1
"""

CLEAN_PLAYS = PLAYS + """
SELECT * EXCLUDE (u), u AS "user", CAST(t AS DATE) AS day FROM q
"""
