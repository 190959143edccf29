"""DuckDB reference queries for the catalog jobs."""

from tastemesh.plans.inputs_sql import STATS, lower_case

MOVIE_GENRE_ROWS = """
SELECT movie_id, generate_subscripts(pieces, 1)::INT AS genre_no, unnest(pieces) AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS pieces FROM movies)"""

GENRE_COUNTS = f"""
SELECT genre, count(*) AS num_movies, count(*) > 50 AS frequent,
    row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank
FROM ({MOVIE_GENRE_ROWS}) GROUP BY genre"""

FILTER_GENRE = """
WITH shown AS (SELECT * EXCLUDE (poster) FROM movies)
SELECT 'token' AS match_mode, * FROM shown WHERE list_contains(string_split(genres, '|'), 'Music')
UNION ALL SELECT 'substring', * FROM shown WHERE contains(genres, 'Music')
UNION ALL SELECT 'pattern', * FROM shown WHERE regexp_matches(genres, 'Music|Sci.Fi')"""

CATALOG_LINK_FILL = """
WITH checked AS (
    SELECT *, 'https://films.example.org/title/tt' || nullif(imdb_id, '') || '/' AS expected,
        CASE WHEN expected IS NULL THEN 'unknown' WHEN coalesce(imdb_link, '') = '' THEN 'filled'
            WHEN imdb_link = expected THEN 'ok' ELSE 'conflict' END AS status
    FROM movies LEFT JOIN movie_links USING (movie_id))
SELECT movie_id, if(status = 'filled', expected, imdb_link) AS imdb_link, tmdb_id, status
FROM checked"""

MOVIE_ID_AUDIT = """
SELECT movie_id,
    movie_id IN (SELECT movie_id FROM movies) AS in_catalog,
    movie_id IN (SELECT movie_id FROM movie_links) AS in_links,
    (SELECT count(*) FROM ratings WHERE ratings.movie_id = ids.movie_id) AS num_ratings,
    (SELECT count(*) FROM movie_tags WHERE movie_tags.movie_id = ids.movie_id) AS num_tags,
    CASE WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'uncatalogued'
        WHEN movie_id NOT IN (SELECT movie_id FROM ratings UNION SELECT movie_id FROM movie_tags)
            THEN 'unused'
        WHEN movie_id NOT IN (SELECT movie_id FROM movie_links) THEN 'unlinked'
        ELSE 'ok' END AS status
FROM (SELECT movie_id FROM ratings UNION SELECT movie_id FROM movie_tags
    UNION SELECT movie_id FROM movies UNION SELECT movie_id FROM movie_links) ids"""

DUPLICATE_TITLES = f"""
WITH {STATS},
titled AS (
    SELECT movie_id, title, coalesce(num_ratings, 0) AS num_ratings,
        {lower_case("nfc_normalize(trim(title, ' '))")} AS title_key
    FROM movies LEFT JOIN stats USING (movie_id))
SELECT movie_id, title, num_ratings,
    first_value(movie_id) OVER (namesakes ORDER BY num_ratings DESC, movie_id) AS main_id,
    count(*) OVER namesakes AS group_size,
    (sum(num_ratings) OVER namesakes)::BIGINT AS group_ratings
FROM titled WHERE title_key <> ''
WINDOW namesakes AS (PARTITION BY title_key) QUALIFY group_size > 1"""
