"""Expected-result SQL (DuckDB dialect) for the catalog and user-history jobs."""

from encore.plans.star_sql import START_TIME

CATALOG_CONFLICTS = """
WITH v AS (SELECT DISTINCT song_id, artist_id, artist_name, title, duration, year FROM song_records),
n AS (SELECT song_id, count(*) AS versions FROM v GROUP BY song_id),
r AS (SELECT song_id, count(*) AS records FROM song_records GROUP BY song_id)
SELECT n.song_id, n.versions, r.records FROM n JOIN r USING (song_id) WHERE n.versions > 1
"""

ARTIST_NAME_VARIANTS = """
SELECT artist_id, list_sort(list_distinct(list(artist_name))) AS names,
       CAST(len(list_distinct(list(artist_name))) AS INTEGER) AS n_names,
       count(DISTINCT song_id) AS songs
FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

_USER_EVENTS = """
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
o AS (SELECT *, CAST(userId AS INTEGER) AS user_id,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev_level
      FROM e)
"""

LEVEL_CHANGES = _USER_EVENTS + f"""
SELECT user_id, {START_TIME} AS changed_at, prev_level AS from_level, level AS to_level
FROM o WHERE prev_level IS NOT NULL AND prev_level <> level
"""

USERS_SCD2 = _USER_EVENTS + f""",
s AS (SELECT * FROM o WHERE prev_level IS NULL OR prev_level <> level),
n AS (SELECT *, lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS next_ts FROM s)
SELECT user_id, level, firstName AS first_name, lastName AS last_name, gender, {START_TIME} AS valid_from,
       CASE WHEN next_ts IS NOT NULL THEN make_timestamp(CAST(floor(next_ts / 1000) AS BIGINT) * 1000000) END
         AS valid_to,
       next_ts IS NULL AS is_current
FROM n
"""

CHURNED_USERS = f"""
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
c AS (SELECT userId, ts, level, row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rn
      FROM e WHERE page = 'Cancellation Confirmation'),
f AS (SELECT userId, {START_TIME} AS churned_at, level FROM c WHERE rn = 1)
SELECT CAST(f.userId AS INTEGER) AS user_id, f.churned_at, f.level,
       (SELECT count(*) FROM e WHERE e.userId = f.userId AND e.page = 'NextSong'
          AND make_timestamp(CAST(floor(e.ts / 1000) AS BIGINT) * 1000000) <= f.churned_at) AS plays
FROM f
"""

FUZZY_SONG_MATCH = """
WITH ev AS (SELECT row_number() OVER () AS play, sessionId, itemInSession, ts, song, artist, length
            FROM listen_events WHERE page = 'NextSong'),
n AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(song)), '\\s+', ' ', 'g')) AS ns,
             lower(regexp_replace(trim(nfc_normalize(artist)), '\\s+', ' ', 'g')) AS na FROM ev),
c0 AS (SELECT song_id, artist_id, duration, lower(regexp_replace(trim(nfc_normalize(title)), '\\s+', ' ', 'g')) AS nt,
              lower(regexp_replace(trim(nfc_normalize(artist_name)), '\\s+', ' ', 'g')) AS nn FROM song_records),
c AS (SELECT song_id, artist_id, duration, nt, nn AS credit FROM c0
      UNION SELECT song_id, artist_id, duration, nt, split_part(nn, ' feat. ', 1) FROM c0),
m AS (SELECT n.play, c.song_id, c.artist_id,
             row_number() OVER (PARTITION BY n.play ORDER BY abs(n.length - c.duration), c.song_id,
                                c.artist_id ASC NULLS LAST) AS rk
      FROM n JOIN c ON n.ns = c.nt AND n.na = c.credit AND abs(n.length - c.duration) <= 1.0)
SELECT n.sessionId AS session_id, n.itemInSession AS item_in_session, n.ts, m.song_id, m.artist_id
FROM n LEFT JOIN m ON m.play = n.play AND m.rk = 1
"""

