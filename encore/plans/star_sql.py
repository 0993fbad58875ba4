"""Expected-result SQL (DuckDB dialect) stating what the core jobs return.

Each constant computes one job's result directly from the landed tables,
registered as views under their own names. The tests run them in DuckDB
and compare with the Spark jobs row for row. Shared fragments:

* ``START_TIME``: 1970-01-01 plus floor(ts/1000) seconds, without zone;
* ``TYPED_EVENTS``: listen_events typed like the staging table.
"""

START_TIME = "make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000)"

TYPED_EVENTS = f"""
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession,
       lastName, CAST(length AS DECIMAL(18,0)) AS length, level, location, method, page,
       CAST(registration AS DOUBLE) AS registration, CAST(sessionId AS INTEGER) AS sessionId,
       song, CAST(status AS INTEGER) AS status, CAST(ts AS VARCHAR) AS ts, userAgent,
       CAST(NULLIF(userId, '') AS INTEGER) AS userId, {START_TIME} AS start_time
FROM listen_events
"""

TYPED_SONGS = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, artist_name, song_id, title,
       CAST(duration AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
FROM song_records
"""

FACT_SONGPLAYS = f"""
WITH e AS ({TYPED_EVENTS}), s AS ({TYPED_SONGS})
SELECT e.start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM e JOIN s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
"""

DIM_USERS = f"""
WITH e AS ({TYPED_EVENTS})
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM e WHERE page = 'NextSong'
"""

DIM_SONGS = f"""
WITH s AS ({TYPED_SONGS})
SELECT DISTINCT song_id, title, artist_id, year, duration FROM s
"""

DIM_ARTISTS = f"""
WITH s AS ({TYPED_SONGS})
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS lattitude, artist_longitude AS longitude
FROM s
"""

DIM_TIME = f"""
WITH e AS ({TYPED_EVENTS})
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM e
"""

TABLE_COUNTS = f"""
SELECT 'songs' AS table_name, (SELECT count(*) FROM ({DIM_SONGS})) AS "rows"
UNION ALL SELECT 'songplays', (SELECT count(*) FROM ({FACT_SONGPLAYS}))
UNION ALL SELECT 'artists', (SELECT count(*) FROM ({DIM_ARTISTS}))
UNION ALL SELECT 'users', (SELECT count(*) FROM ({DIM_USERS}))
UNION ALL SELECT 'time', (SELECT count(*) FROM listen_events)
UNION ALL SELECT 'staging_events', (SELECT count(*) FROM listen_events)
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_records)
"""

FILTER_PLAYS = f"""
WITH e AS ({TYPED_EVENTS})
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, userId
FROM e WHERE page = 'NextSong'
"""

STAGE_TYPED_EVENTS = f"""
WITH e AS ({TYPED_EVENTS})
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, userId
FROM e
"""

STAGING_APPEND = """
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM listen_events) AS "rows"
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_records)
"""

TIMESTAMP_FROM_EPOCH = f"SELECT DISTINCT ts, {START_TIME} AS start_time FROM listen_events"

DEDUPE_LOG_RECORDS = "SELECT DISTINCT * FROM listen_events"

DIM_USERS_LATEST = f"""
WITH e AS ({TYPED_EVENTS}),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY CAST(ts AS BIGINT) DESC, sessionId DESC,
             itemInSession DESC, CASE WHEN level = 'paid' THEN 1 ELSE 0 END DESC) AS rn
      FROM e WHERE page = 'NextSong' AND userId IS NOT NULL)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM r WHERE rn = 1
"""

DIM_SONGS_UNIQUE = f"""
WITH d AS ({DIM_SONGS}),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY year DESC, duration DESC, title ASC,
             artist_id ASC NULLS LAST) AS rn FROM d WHERE song_id IS NOT NULL)
SELECT song_id, title, artist_id, year, duration FROM r WHERE rn = 1
"""

DIM_ARTISTS_UNIQUE = f"""
WITH d AS ({DIM_ARTISTS}),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY length(name) ASC NULLS LAST,
             name ASC NULLS LAST, location ASC NULLS LAST, lattitude ASC NULLS LAST,
             longitude ASC NULLS LAST) AS rn FROM d WHERE artist_id IS NOT NULL)
SELECT artist_id, name, location, lattitude, longitude FROM r WHERE rn = 1
"""

DIM_TIME_UNIQUE = f"SELECT DISTINCT * FROM ({DIM_TIME})"

FACT_SONGPLAYS_SCALE5 = f"""
SELECT {START_TIME} AS start_time, CAST(NULLIF(le.userId, '') AS INTEGER) AS user_id, le.level, sr.song_id,
       sr.artist_id, CAST(le.sessionId AS INTEGER) AS session_id, le.location, le.userAgent AS user_agent
FROM listen_events le JOIN song_records sr ON le.song = sr.title AND le.artist = sr.artist_name
 AND CAST(le.length AS DECIMAL(18,5)) = CAST(sr.duration AS DECIMAL(18,5))
WHERE le.page = 'NextSong'
"""

UNMATCHED_PLAYS = f"""
WITH e AS ({TYPED_EVENTS}), s AS ({TYPED_SONGS})
SELECT e.start_time, e.userId AS user_id, e.sessionId AS session_id, e.itemInSession AS item_in_session,
       e.song, e.artist, e.length
FROM e WHERE e.page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM s WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
"""
