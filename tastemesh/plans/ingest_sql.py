"""DuckDB reference queries for the ingestion and upsert jobs."""

from tastemesh.plans.inputs_sql import CHANGES, KNOWN_RATING, STATS_WITH_FEED

RATINGS_CSV_LOAD = r"""
WITH lines AS (
    SELECT file_id, line_no, regexp_replace(line_text, '\r$', '') AS text,
        string_split(text, ',') AS fields, try_cast(fields[3] AS DOUBLE) AS stars,
        regexp_full_match(text, '\d{1,18},\d{1,18},(\d+(\.\d+)?)?,\d{1,10}')
            AND (fields[3] = '' OR stars BETWEEN 0.5 AND 5 AND stars % 0.5 = 0) AS accepted
    FROM rating_lines WHERE line_no <> 1)
SELECT file_id, line_no, accepted,
    CASE WHEN accepted THEN fields[1]::BIGINT END AS user_id,
    CASE WHEN accepted THEN fields[2]::BIGINT END AS movie_id,
    CASE WHEN accepted THEN stars END AS rating,
    CASE WHEN accepted THEN make_timestamp(fields[4]::BIGINT * 1000000) END AS rated_at
FROM lines"""

CATALOG_CSV_LOAD = r"""
WITH texts AS (
    SELECT file_id, line_no, regexp_replace(
        CASE line_no WHEN 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END, '\r$', '') AS text
    FROM catalog_lines),
lines AS (
    SELECT file_id, line_no,
        regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM texts),
checked AS (
    SELECT line.file_id, line.line_no, header.fields AS names,
        coalesce(line.well_quoted AND len(line.fields) = len(names) AND regexp_full_match(
            line.fields[list_position(names, 'movieId')], '\d{1,18}'), false) AS accepted,
        CASE WHEN accepted THEN line.fields END AS kept
    FROM lines line LEFT JOIN lines header ON header.file_id = line.file_id AND header.line_no = 1
    WHERE line.line_no <> 1)
SELECT file_id, line_no, accepted,
    kept[list_position(names, 'movieId')]::BIGINT AS movie_id,
    kept[list_position(names, 'title')] AS title,
    kept[list_position(names, 'genres')] AS genres,
    kept[list_position(names, 'Imdb Link')] AS imdb_link,
    try_cast(regexp_extract(kept[list_position(names, 'IMDB Score')], '^\d+(\.\d+)?$') AS DOUBLE)
        AS imdb_score,
    kept[list_position(names, 'Poster')] AS poster
FROM checked"""

_UPSERT_COLUMNS = ", ".join(
    f"coalesce(arg_max(line.{name}, (file_id, line_no)), any_value(movies.{name})) AS {name}"
    for name in ("title", "genres", "imdb_link", "imdb_score", "poster")
)

CATALOG_UPSERT = f"""
WITH merged AS (
    SELECT movie_id, {_UPSERT_COLUMNS}
    FROM (FROM ({CATALOG_CSV_LOAD}) WHERE accepted) line FULL JOIN movies USING (movie_id)
    GROUP BY movie_id)
SELECT *, CASE WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'inserted'
    WHEN movie_id IN (SELECT movie_id FROM (FROM merged EXCEPT FROM movies)) THEN 'updated'
    ELSE 'unchanged' END AS change
FROM merged"""

RATINGS_UPSERT = f"""
WITH {CHANGES}
SELECT user_id, movie_id, rating, rated_epoch, origin
FROM (SELECT *, 'history' AS origin FROM ratings WHERE rating BETWEEN 0.5 AND 5
    UNION ALL BY NAME SELECT *, 'feed' AS origin FROM changes)
QUALIFY rating > 0 AND row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_epoch DESC, feed_id DESC NULLS LAST, rating DESC) = 1"""

MOVIE_STATS_REFRESH = f"""
WITH {STATS_WITH_FEED}
SELECT movie_id, num_ratings - added AS old_count, added, num_ratings, avg_rating,
    old_count < 50 AND num_ratings >= 50 AS newly_popular
FROM stats"""

ACTIVE_USER_EXTRACT = """
WITH latest AS (
    FROM ratings WHERE rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, rating DESC) = 1),
kept AS (FROM latest QUALIFY count(*) OVER (PARTITION BY user_id) >= 20),
tags AS (
    SELECT DISTINCT * FROM movie_tags WHERE tag <> '' AND user_id IN (SELECT user_id FROM kept)),
named AS (SELECT movie_id FROM kept UNION SELECT movie_id FROM tags)
SELECT 'ratings' AS file_name, movie_id, user_id, rated_epoch AS epoch, rating, NULL AS detail
FROM kept
UNION ALL SELECT 'tags', movie_id, user_id, tagged_epoch, NULL, tag FROM tags
UNION ALL SELECT 'movies', movie_id, NULL, NULL, NULL, title FROM movies NATURAL JOIN named
UNION ALL SELECT 'links', movie_id, NULL, NULL, NULL, imdb_id FROM movie_links NATURAL JOIN named"""

DELIVERIES_TO_POPULAR_MOVIES = f"""
SELECT movie_id, title, genres, count(*) AS num_ratings, count(file_id) AS num_delivered,
    avg({KNOWN_RATING}) AS avg_rating
FROM (FROM ratings UNION ALL BY NAME FROM ({RATINGS_CSV_LOAD}) WHERE accepted)
JOIN ({CATALOG_UPSERT}) USING (movie_id)
GROUP BY ALL HAVING count(*) >= 50"""
