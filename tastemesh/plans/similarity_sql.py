"""DuckDB reference queries for the similarity jobs, scoring every pair by brute force."""

from tastemesh.plans.inputs_sql import (
    CELLS,
    KNOWN_RATING,
    MOVIE_GENRES,
    VISITOR_TARGETS,
    lower_case,
    neighbours,
)

_NEIGHBOUR_ROWS = """
SELECT target_id AS user_id, rank, neighbour_id, similarity, shared_movies FROM neighbours"""

COSINE_NEIGHBOURS = f"WITH {CELLS}, {VISITOR_TARGETS}, {neighbours()} {_NEIGHBOUR_ROWS}"

PEARSON_NEIGHBOURS = f"""
WITH {CELLS}, {VISITOR_TARGETS}, {neighbours(measure="pearson")} {_NEIGHBOUR_ROWS}"""

RATING_VALUE_NEIGHBOURS = f"""
WITH history AS (SELECT user_id AS neighbour_id, {KNOWN_RATING} AS known FROM ratings),
own AS (SELECT user_id, {KNOWN_RATING} AS known FROM visitors),
fills AS (
    SELECT user_id, (coalesce(sum(known), 0) + (SELECT coalesce(sum(known), 0) FROM history))
        / nullif(count(known) + (SELECT count(known) FROM history), 0) AS fill
    FROM own GROUP BY user_id),
own_signs AS (
    SELECT user_id, fill, avg(sign(coalesce(known, fill))) AS own_sign
    FROM own JOIN fills USING (user_id) WHERE fill IS NOT NULL GROUP BY ALL),
signs AS (SELECT neighbour_id, sign(known) AS row_sign, count(*) AS n FROM history GROUP BY ALL),
pairs AS (
    SELECT user_id, neighbour_id, sum(n)::BIGINT AS num_rows,
        sum(n * own_sign * coalesce(row_sign, sign(fill))) / sum(n) AS similarity
    FROM own_signs JOIN signs ON user_id <> neighbour_id GROUP BY ALL)
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
    neighbour_id, similarity, num_rows
FROM pairs QUALIFY rank <= 30"""

_MOVIE_SUMS = """moments AS (
    SELECT movie_id, count(*) AS raters, sum(rating) AS total, sum(rating * rating) AS squares,
        (SELECT count(DISTINCT user_id) FROM cells) AS size
    FROM cells GROUP BY movie_id),
dots AS (
    SELECT a.movie_id AS left_id, b.movie_id AS right_id, sum(a.rating * b.rating) AS dot,
        count(*) AS shared_users
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)"""

_CORRELATION = """(a.size * coalesce(dot, 0) - a.total * b.total) / sqrt(nullif(
    (a.size * a.squares - a.total ** 2) * (b.size * b.squares - b.total ** 2), 0))"""

_PAIR_ROWS = f"""SELECT a.movie_id, b.movie_id AS other_id, {_CORRELATION} AS correlation,
    coalesce(shared_users, 0) AS shared_users"""

_CO_RATED = "dots JOIN moments a ON a.movie_id = left_id JOIN moments b ON b.movie_id = right_id"

MOVIE_PEARSON_MATRIX = f"""
WITH {CELLS}, {_MOVIE_SUMS}, popular AS (FROM moments WHERE raters >= 50)
{_PAIR_ROWS}
FROM popular a JOIN popular b ON a.movie_id < b.movie_id
LEFT JOIN dots ON left_id = a.movie_id AND right_id = b.movie_id"""

MOVIE_PEARSON_NEIGHBOURS = f"""
WITH {CELLS}, {_MOVIE_SUMS}
SELECT movie_id, row_number() OVER (
        PARTITION BY movie_id ORDER BY round(correlation, 9) DESC, other_id)::INT AS rank,
    other_id, correlation, shared_users
FROM ({_PAIR_ROWS} FROM {_CO_RATED}) WHERE round(correlation, 9) > 0 QUALIFY rank <= 30"""

MOVIE_SIMILARITY_ROW = f"""
WITH {CELLS}, {_MOVIE_SUMS}
{_PAIR_ROWS}
FROM (FROM moments ORDER BY raters DESC, movie_id LIMIT 1) a
JOIN moments b ON a.movie_id <> b.movie_id
LEFT JOIN dots ON left_id = a.movie_id AND right_id = b.movie_id"""

MOVIES_LIKED_TOGETHER = f"""
WITH {CELLS},
likes AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM cells WHERE rating >= 4)
SELECT a.movie_id,
    row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id)::INT AS rank,
    b.movie_id AS other_id, count(*) AS num_both, count(*) / a.fans AS confidence,
    count(*) / a.fans / (b.fans / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.fans, b.fans HAVING count(*) >= 2 QUALIFY rank <= 20"""

EXACT_SIMILAR_MOVIES = f"""
WITH {CELLS}, {_MOVIE_SUMS}
SELECT a.movie_id, b.movie_id AS other_id, dot / sqrt(a.squares * b.squares) AS similarity
FROM {_CO_RATED}
WHERE left_id < right_id AND least(a.raters, b.raters) >= 50 AND round(similarity, 9) >= 0.2"""

MOVIE_SIMILARITY_GROUPS = f"""
WITH RECURSIVE {CELLS},
pairs AS MATERIALIZED ({EXACT_SIMILAR_MOVIES}),
links AS (SELECT movie_id, other_id FROM pairs UNION ALL SELECT other_id, movie_id FROM pairs),
reached AS (
    SELECT movie_id AS start, movie_id FROM cells GROUP BY movie_id HAVING count(*) >= 50
    UNION SELECT start, other_id FROM reached JOIN links USING (movie_id))
SELECT start AS movie_id, min(movie_id) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.movie_id = start) AS num_links
FROM reached GROUP BY start"""

MOVIE_CONTENT_NEIGHBOURS = f"""
WITH {MOVIE_GENRES},
counts AS (
    SELECT movie_id, 'genre' AS kind, genre AS term, 1 AS uses FROM movie_genres
    WHERE genre <> '(no genres listed)'
    UNION ALL SELECT movie_id, 'tag', {lower_case("trim(tag, ' ')")} AS term,
        count(DISTINCT user_id)
    FROM movie_tags SEMI JOIN movies USING (movie_id) WHERE term <> '' GROUP BY ALL),
weights AS (
    SELECT *, uses * ln((SELECT count(*) FROM movies) / count(*) OVER (PARTITION BY kind, term))
        AS weight
    FROM counts QUALIFY weight > 0),
units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS unit
    FROM weights),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, sum(a.unit * b.unit) AS similarity
    FROM units a JOIN units b USING (kind, term) WHERE a.movie_id <> b.movie_id GROUP BY ALL)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id)::INT
        AS rank,
    other_id, similarity
FROM pairs WHERE round(similarity, 9) > 0 QUALIFY rank <= 30"""
