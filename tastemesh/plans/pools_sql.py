"""DuckDB reference queries for the sampling and matrix jobs."""

from tastemesh.plans.inputs_sql import CELLS, SAMPLED_USERS, KNOWN_RATING, SAMPLE_HASH

SAMPLE_USERS_EXACT = f"""
WITH {SAMPLED_USERS}
SELECT user_id, count(*) AS num_ratings FROM ratings JOIN drawn USING (user_id) GROUP BY user_id"""

SAMPLE_USERS_BERNOULLI = f"""
SELECT user_id, count(*) AS num_ratings FROM ratings WHERE {SAMPLE_HASH} < '66666666' GROUP BY user_id"""

APPEND_AND_IMPUTE_RATINGS = f"""
WITH combined AS (
    SELECT *, {KNOWN_RATING} AS known
    FROM (SELECT 'history' AS origin, * FROM ratings
        UNION ALL BY NAME SELECT 'visitor' AS origin, * FROM visitors))
SELECT origin, user_id, movie_id, coalesce(known, avg(known) OVER ()) AS rating, rated_epoch,
    known IS NULL AS imputed
FROM combined"""

_MOVIE_COLUMNS = ", ".join(
    f"coalesce(max(rating) FILTER (place = {rank}), 0) AS m{rank:02d}"
    for rank in range(1, 21)
)

RATING_MATRIX_WIDE = f"""
WITH {CELLS},
places AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
    FROM ratings GROUP BY movie_id)
SELECT user_id, {_MOVIE_COLUMNS}
FROM (SELECT DISTINCT user_id FROM ratings)
LEFT JOIN cells USING (user_id) LEFT JOIN places USING (movie_id) GROUP BY user_id"""

USER_VECTORS = f"""
WITH {CELLS}
SELECT user_id, (SELECT count(DISTINCT movie_id) FROM cells)::INT AS vector_size,
    list(place ORDER BY place) AS positions, list(rating ORDER BY place) AS stars,
    sqrt(sum(rating * rating)) AS norm
FROM (SELECT *, (dense_rank() OVER (ORDER BY movie_id) - 1)::INT AS place FROM cells)
GROUP BY user_id"""
