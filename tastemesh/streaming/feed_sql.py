"""DuckDB reference queries for the feed streams' results after all input is processed."""

from tastemesh.plans.inputs_sql import BY_POPULARITY, CHANGES, STATS_WITH_FEED

_DELAY = "(epoch_us(received_at) - rated_epoch::HUGEINT * 1000000)"
_MICROS_PER_DAY = 86_400_000_000

_ON_TIME_CTE = f"{CHANGES}, timely AS (FROM changes WHERE rating >= 0.5 AND abs({_DELAY}) <= {_MICROS_PER_DAY})"

STREAM_FEED_INGEST = f"""
SELECT feed_id, user_id, movie_id, rating, rated_epoch,
    make_timestamp(epoch_us(received_at))::DATE AS received_date,
    CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_epoch IS NULL
            THEN 'incomplete'
        WHEN rating NOT IN (0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
        WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
        WHEN rating = 0 THEN 'withdrawal' ELSE 'rating' END AS status,
    coalesce({_DELAY} > {_MICROS_PER_DAY}, false) AS late
FROM (SELECT DISTINCT * FROM rating_feed)"""

STREAM_RATINGS_UPSERT = f"""
WITH {CHANGES}
SELECT user_id, movie_id, feed_id, rated_epoch, nullif(rating, 0) AS rating,
    changes.rating = 0 AS withdrawn
FROM changes QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, feed_id DESC) = 1"""

STREAM_POPULAR_MOVIES = f"""
WITH {STATS_WITH_FEED}
SELECT movie_id, title, genres, num_ratings, added AS num_new, avg_rating
FROM stats JOIN movies USING (movie_id) WHERE num_ratings >= 50"""

STREAM_TRENDING_MOVIES = f"""
WITH {_ON_TIME_CTE},
windowed AS (
    SELECT movie_id, rating,
        make_timestamp((rated_epoch // 21600 - unnest(range(4))) * 21600000000) AS window_start
    FROM timely)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY {BY_POPULARITY})::INT AS rank,
    movie_id, num_ratings, avg_rating
FROM (SELECT window_start, movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
    FROM windowed GROUP BY ALL)
QUALIFY rank <= 20"""

STREAM_RATING_SITTINGS = f"""
WITH {_ON_TIME_CTE},
paused AS (
    SELECT *, rated_epoch - lag(rated_epoch) OVER (PARTITION BY user_id ORDER BY rated_epoch) AS gap
    FROM timely),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY rated_epoch) AS n
    FROM paused)
SELECT user_id, min(rated_epoch) AS first_epoch, max(rated_epoch) AS last_epoch,
    count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, n"""
