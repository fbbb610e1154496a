"""Reports over the star schema and the play-to-catalogue matching.

"Facts" are the rows the song-play builder forms (one per distinct matched play). The
fact is joined to dimensions reduced to one row per key first, so a key with several
dimension variants never multiplies facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_date
from tunestar.functions.udfs import folded
from tunestar.operators import distinct_rows_with, plays_of
from tunestar.plans import builders


def facts(events: DataFrame, songs: DataFrame, *columns: str) -> DataFrame:
    """The fact's rows without ids: one per distinct matched play, with the given ``columns`` or all."""
    rows = builders.songplay_rows(events, songs)
    return distinct_rows_with(rows, *columns) if columns else rows.distinct()


def least_per_key(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per key: the least attribute tuple, left to right, NULL lowest.

    ``min`` over a struct is a partial aggregation, so a key with many rows is reduced
    map-side instead of being gathered in one task.
    """
    least = F.min(F.struct(*[F.col(a) for a in attrs])).alias("_least")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(least).select(
        key, *[F.col("_least").getField(a).alias(a) for a in attrs]
    )


def star_join(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every fact row with listener, song, artist and calendar attributes; one row per fact."""
    u = least_per_key(users, "user_id", ["first_name", "last_name", "gender"])
    s = least_per_key(songs, "song_id", ["title", "year", "duration"])
    a = least_per_key(artists.withColumnRenamed("name", "artist_name"), "artist_id", ["artist_name"])
    joined = fact.join(u, "user_id", "left").join(s, "song_id", "left").join(a, "artist_id", "left")
    ts = F.col("start_time")
    return joined.select(
        *fact.columns,
        "first_name",
        "last_name",
        "gender",
        "title",
        "year",
        "duration",
        "artist_name",
        F.hour(ts).alias("hour"),
        (F.dayofweek(ts) - 1).alias("weekday"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("cal_year"),
    )


STAR_JOIN_SQL = """
WITH u AS (SELECT user_id, min((first_name, last_name, gender)) AS t FROM known_users
           WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT song_id, min((title, year, duration)) AS t FROM known_songs WHERE song_id IS NOT NULL GROUP BY song_id),
a AS (SELECT artist_id, min(name) AS artist_name FROM known_artists WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT f.*, u.t[1] AS first_name, u.t[2] AS last_name, u.t[3] AS gender, s.t[1] AS title, s.t[2] AS year,
       s.t[3] AS duration, a.artist_name,
       CAST(hour(f.start_time) AS INTEGER) AS hour, CAST(dayofweek(f.start_time) AS INTEGER) AS weekday,
       CAST(week(f.start_time) AS INTEGER) AS week, CAST(month(f.start_time) AS INTEGER) AS month,
       CAST(year(f.start_time) AS INTEGER) AS cal_year
FROM prior_songplays f LEFT JOIN u ON u.user_id = f.user_id LEFT JOIN s ON s.song_id = f.song_id
LEFT JOIN a ON a.artist_id = f.artist_id
"""


def count_plays(star: DataFrame, *by) -> DataFrame:
    """Fact rows and distinct non-NULL listeners grouped by any columns or expressions."""
    return star.groupBy(*by).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def play_counts(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct listeners by play date and level, as the dashboard shows them."""
    return count_plays(fact, F.to_date("start_time").alias("play_date"), F.col("level"))


PLAY_COUNTS_SQL = """
SELECT CAST(start_time AS DATE) AS play_date, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM prior_songplays GROUP BY 1, 2
"""


def _top(df: DataFrame, order_cols, n: int) -> DataFrame:
    # orderBy + limit plans as TakeOrderedAndProject: each task keeps its own n best rows.
    best = df.orderBy(*order_cols).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_songs(events: DataFrame, songs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played catalogue songs, with title and artist name."""
    counts = facts(events, songs).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    best = _top(counts, [F.col("plays").desc(), F.col("song_id").asc()], n)
    names = least_per_key(songs, "song_id", ["title", "artist_name"])
    return best.join(names, "song_id", "left").select("rank", "song_id", "title", "artist_name", "plays", "listeners")


TOP_SONGS_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong'),
c AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM f GROUP BY song_id),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM c),
n AS (SELECT song_id, min((title, artist_name)) AS t FROM song_catalog GROUP BY song_id)
SELECT CAST(r.rank AS INTEGER) AS rank, r.song_id, n.t[1] AS title, n.t[2] AS artist_name, r.plays, r.listeners
FROM r LEFT JOIN n ON n.song_id = r.song_id WHERE r.rank <= 20
"""


def top_artists(events: DataFrame, songs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played artists by plays, with listeners and distinct songs."""
    counts = facts(events, songs).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )
    best = _top(counts, [F.col("plays").desc(), F.col("artist_id").asc()], n)
    names = songs.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    return best.join(names, "artist_id", "left").select(
        "rank", "artist_id", "artist_name", "plays", "listeners", "songs"
    )


TOP_ARTISTS_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong'),
c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
      FROM f GROUP BY artist_id),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist_id) AS rank FROM c),
n AS (SELECT artist_id, min(artist_name) AS artist_name FROM song_catalog GROUP BY artist_id)
SELECT CAST(r.rank AS INTEGER) AS rank, r.artist_id, n.artist_name, r.plays, r.listeners, r.songs
FROM r LEFT JOIN n ON n.artist_id = r.artist_id WHERE r.rank <= 20
"""


def plays_by_release_decade(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Facts by the release decade of their song (year 0, unknown, gives NULL)."""
    years = builders.song_rows(songs).select("song_id", "year").distinct()
    f = facts(events, songs).join(years, "song_id")
    decade = F.when(F.col("year") != 0, F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    return f.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("songs")
    )


PLAYS_BY_RELEASE_DECADE_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong'),
y AS (SELECT DISTINCT song_id, year FROM song_catalog)
SELECT CAST(CASE WHEN y.year <> 0 THEN y.year - y.year % 10 END AS INTEGER) AS decade, count(*) AS plays,
       count(DISTINCT f.song_id) AS songs
FROM f JOIN y ON y.song_id = f.song_id GROUP BY 1
"""


def plays_by_artist_location(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Facts per rounded artist coordinate cell; an artist with several cells counts under each."""
    cells = builders.artist_rows(songs).select("artist_id", "latitude", "longitude").distinct()
    f = facts(events, songs).join(cells, "artist_id")
    return f.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("user_id").alias("listeners"),
    )


PLAYS_BY_ARTIST_LOCATION_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong'),
c AS (SELECT DISTINCT artist_id, CAST(artist_latitude AS DECIMAL(18,0)) AS latitude,
             CAST(artist_longitude AS DECIMAL(18,0)) AS longitude FROM song_catalog)
SELECT c.latitude, c.longitude, count(*) AS plays, count(DISTINCT f.artist_id) AS artists,
       count(DISTINCT f.user_id) AS listeners
FROM f JOIN c ON c.artist_id = f.artist_id GROUP BY 1, 2
"""


def _catalog_keys(songs: DataFrame) -> DataFrame:
    return songs.select(F.col("title").alias("_k_song"), F.col("artist_name").alias("_k_artist")).distinct()


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Song and artist texts of plays that match no catalogue record, with a near-match flag.

    The near-match test folds both sides (Unicode NFC, trimmed, lower-cased) in a small
    vectorized helper that only sees distinct texts.
    """
    keys = _catalog_keys(songs)
    texts = plays_of(events.distinct()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )
    # Each text is looked up once, however often it was played.
    groups = texts.join(keys, (texts["song"] == keys["_k_song"]) & (texts["artist"] == keys["_k_artist"]), "left_anti")
    loose_catalog = keys.select(
        folded(F.col("_k_song")).alias("_f_song"), folded(F.col("_k_artist")).alias("_f_artist")
    ).distinct()
    loose = groups.select(
        "song", "artist", folded(F.col("song")).alias("_f_song"), folded(F.col("artist")).alias("_f_artist")
    )
    near = loose.join(loose_catalog, ["_f_song", "_f_artist"], "left_semi").select(
        F.col("song").alias("_n_song"), F.col("artist").alias("_n_artist"), F.lit(True).alias("_near")
    )
    matched = groups.join(
        near, F.col("song").eqNullSafe(F.col("_n_song")) & F.col("artist").eqNullSafe(F.col("_n_artist")), "left"
    )
    return matched.select("song", "artist", "plays", "listeners", F.coalesce("_near", F.lit(False)).alias("near_match"))


UNMATCHED_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_events),
u AS (SELECT * FROM p WHERE page = 'NextSong' AND NOT EXISTS (
        SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist)),
g AS (SELECT song, artist, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners FROM u GROUP BY song, artist),
k AS (SELECT DISTINCT lower(trim(nfc_normalize(title))) AS fs, lower(trim(nfc_normalize(artist_name))) AS fa
      FROM song_catalog)
SELECT g.song, g.artist, g.plays, g.listeners,
       EXISTS (SELECT 1 FROM k WHERE k.fs = lower(trim(nfc_normalize(g.song))) AND k.fa = lower(trim(nfc_normalize(g.artist))))
         AS near_match
FROM g
"""


def match_rate_by_day(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Daily share of distinct plays that match at least one catalogue record."""
    texts = distinct_rows_with(plays_of(events), "ts", "song", "artist").groupBy(epoch_ms_to_date("ts").alias("play_date"), "song", "artist").agg(F.count(F.lit(1)).alias("n"))
    keys = _catalog_keys(songs).withColumn("_hit", F.lit(True))
    joined = texts.join(keys, (texts["song"] == keys["_k_song"]) & (texts["artist"] == keys["_k_artist"]), "left")
    return (
        joined.groupBy("play_date")
        .agg(F.sum("n").alias("plays"), F.coalesce(F.sum(F.when(F.col("_hit"), F.col("n"))), F.lit(0)).alias("matched_plays"))
        .withColumn("match_rate", F.col("matched_plays").cast("double") / F.col("plays"))
    )


MATCH_RATE_BY_DAY_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_events), k AS (SELECT DISTINCT title, artist_name FROM song_catalog)
SELECT CAST(make_timestamp(p.ts * 1000) AS DATE) AS play_date, count(*) AS plays, count(k.title) AS matched_plays,
       CAST(count(k.title) AS DOUBLE) / count(*) AS match_rate
FROM p LEFT JOIN k ON k.title = p.song AND k.artist_name = p.artist
WHERE p.page = 'NextSong' GROUP BY 1
"""


def listener_variants(events: DataFrame) -> DataFrame:
    """Listeners whose plays carry more than one (first name, last name, gender, level)."""
    variants = (
        plays_of(events)
        .where(F.col("userId") != "")
        .select("userId", "firstName", "lastName", "gender", "level")
        .distinct()
    )
    return (
        variants.groupBy("userId")
        .agg(F.count(F.lit(1)).alias("variants"), F.count_distinct("level").alias("levels"))
        .where(F.col("variants") >= 2)
        .select(F.col("userId").cast("int").alias("user_id"), "variants", "levels")
    )


LISTENER_VARIANTS_SQL = """
SELECT CAST(userId AS INTEGER) AS user_id, count(*) AS variants, count(DISTINCT level) AS levels
FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events
      WHERE page = 'NextSong' AND userId <> '')
GROUP BY userId HAVING count(*) >= 2
"""


def artist_name_variants(songs: DataFrame) -> DataFrame:
    """Artist ids with more than one artists-dimension row, with their sorted names."""
    return (
        builders.artist_rows(songs)
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.col("variants") >= 2)
    )


ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, count(*) AS variants, list_sort(list_distinct(list(name))) AS names
FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
             CAST(artist_latitude AS DECIMAL(18,0)) AS lat, CAST(artist_longitude AS DECIMAL(18,0)) AS lon
      FROM song_catalog)
GROUP BY artist_id HAVING count(*) >= 2
"""


def catalog_title_collisions(songs: DataFrame) -> DataFrame:
    """Title and artist-name pairs shared by several song ids."""
    return (
        songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("title", "artist_name", "song_id")
        .distinct()
        .groupBy("title", "artist_name")
        .agg(F.count("song_id").alias("songs"), F.array_sort(F.collect_list("song_id")).alias("song_ids"))
        .where(F.col("songs") >= 2)
    )


CATALOG_TITLE_COLLISIONS_SQL = """
SELECT title, artist_name, count(DISTINCT song_id) AS songs, list_sort(list_distinct(list(song_id))) AS song_ids
FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL
GROUP BY title, artist_name HAVING count(DISTINCT song_id) >= 2
"""


def catalog_duplicates(songs: DataFrame) -> DataFrame:
    """Song ids held by more than one catalogue record, with records and distinct variants."""
    per_variant = songs.groupBy(*songs.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy("song_id")
        .agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("records") >= 2)
        .select("song_id", F.col("records").cast("bigint"), "variants")
    )


CATALOG_DUPLICATES_SQL = """
SELECT song_id, count(*) AS records, count(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude,
       artist_location, artist_name, song_id, title, duration, year)) AS variants
FROM song_catalog GROUP BY song_id HAVING count(*) >= 2
"""
