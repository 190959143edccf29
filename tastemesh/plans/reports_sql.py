"""DuckDB reference queries for the reports. Approximate metrics are computed exactly here."""

from tastemesh.plans.inputs_sql import (
    BY_POPULARITY,
    CELLS,
    KNOWN_RATING,
    MOVIE_GENRES,
    POPULAR,
    lower_case,
)

_RATED_AT = "make_timestamp(rated_epoch * 1000000)"

RATINGS_QUALITY_REPORT = """
SELECT count(*) AS num_rows,
    count(DISTINCT user_id) AS num_users,
    count(DISTINCT movie_id) AS num_movies,
    count(*) FILTER (rating IS NULL) AS null_ratings,
    count(*) FILTER (isnan(rating)) AS nan_ratings,
    null_ratings + nan_ratings > 0 AS has_missing,
    count(*) FILTER (NOT isnan(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))
        AS off_scale,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rows,
    (SELECT count(*) FROM (SELECT 1 FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1))
        AS repeated_pairs,
    coalesce(max(user_id) + 1, 0) AS next_user_id
FROM ratings"""

POPULAR_MOVIES = f"WITH {POPULAR} SELECT * FROM popular"

MOVIE_RATING_STATS = f"""
SELECT *, row_number() OVER (ORDER BY {BY_POPULARITY}) AS popularity_rank
FROM (SELECT movie_id, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
        avg({KNOWN_RATING}) AS avg_rating
    FROM ratings GROUP BY movie_id)"""

DAMPED_MOVIE_RANKING = f"""
WITH {CELLS}
SELECT *, row_number() OVER (ORDER BY round(damped_rating, 9) DESC, movie_id) AS rank
FROM (SELECT movie_id, title, count(*) AS num_raters, avg(rating) AS avg_rating,
        (sum(rating) + 50 * (SELECT avg(rating) FROM cells)) / (count(*) + 50) AS damped_rating,
        imdb_score
    FROM cells JOIN movies USING (movie_id) GROUP BY movie_id, title, imdb_score)"""

POPULARITY_HISTORY = f"""
SELECT DISTINCT movie_id, month_start,
    count(*) OVER (PARTITION BY movie_id, month_start) AS added,
    count(*) OVER so_far AS num_ratings,
    avg({KNOWN_RATING}) OVER so_far AS avg_rating,
    num_ratings >= 50 AND num_ratings - added < 50 AS became_popular
FROM (SELECT *, date_trunc('month', {_RATED_AT})::DATE AS month_start FROM ratings)
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)"""

APPROX_HIT_MOVIES = """
SELECT * FROM (
    SELECT movie_id, count(*) AS num_ratings, (SELECT count(*) FROM ratings) AS total_rows
    FROM ratings GROUP BY movie_id)
WHERE num_ratings * 200 >= total_rows"""

USER_RATING_PROFILES = f"""
WITH {CELLS}
SELECT user_id, num_rows, first_epoch, last_epoch, count(rating) AS num_movies,
    avg(rating) AS avg_rating, stddev_pop(rating) AS stddev_rating,
    count(rating) >= 20 AS established
FROM (SELECT user_id, count(*) AS num_rows, min(rated_epoch) AS first_epoch,
        max(rated_epoch) AS last_epoch
    FROM ratings GROUP BY user_id)
LEFT JOIN cells USING (user_id) GROUP BY ALL"""

USER_GENRE_PROFILES = f"""
WITH {CELLS}, {MOVIE_GENRES}
SELECT user_id, genre, count(*) AS num_movies, avg(rating) AS avg_rating,
    count(*) / any_value(all_movies) AS share,
    row_number() OVER (
        PARTITION BY user_id ORDER BY count(*) DESC, avg(rating) DESC, genre)::INT AS rank
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS all_movies FROM cells)
JOIN movie_genres USING (movie_id) GROUP BY user_id, genre"""

GENRE_YEARLY_TREND = rf"""
WITH {MOVIE_GENRES},
years AS (
    SELECT genre,
        try_cast(regexp_extract(title, '\((\d\d\d)\d\) *$', 1) AS INT) * 10 AS release_decade,
        year({_RATED_AT})::INT AS rated_year,
        count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating
    FROM ratings JOIN movie_genres USING (movie_id) JOIN movies USING (movie_id)
    WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL)
SELECT this.*, this.num_ratings - coalesce(earlier.num_ratings, 0) AS count_change
FROM years this LEFT JOIN years earlier ON earlier.genre = this.genre
    AND earlier.release_decade IS NOT DISTINCT FROM this.release_decade
    AND earlier.rated_year = this.rated_year - 1"""

EXACT_GENRE_AUDIENCE = f"""
WITH {MOVIE_GENRES}
SELECT genre, period, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users
FROM (SELECT *, unnest([year({_RATED_AT})::VARCHAR, 'all']) AS period FROM ratings)
JOIN movie_genres USING (movie_id) GROUP BY ALL"""

MOVIE_TOP_TAGS = f"""
WITH {CELLS},
uses AS (SELECT DISTINCT user_id, movie_id, {lower_case("trim(tag, ' ')")} AS tag FROM movie_tags)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS num_users, avg(rating) AS avg_rating
FROM uses LEFT JOIN cells USING (user_id, movie_id) WHERE tag <> ''
GROUP BY movie_id, tag QUALIFY rank <= 5"""
