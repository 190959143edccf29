"""DuckDB reference queries for the neighbourhood recommenders."""

from tastemesh.plans.inputs_sql import (
    CELLS,
    SAMPLED_USERS,
    KNOWN_RATING,
    LATEST_ANSWERS,
    MOVIE_GENRES,
    POPULAR,
    SUBMITTED,
    SAMPLE_HASH,
    VISITOR_TARGETS,
    neighbours,
)
from tastemesh.plans.similarity_sql import MOVIE_PEARSON_NEIGHBOURS

SCORES = """scores AS (
    SELECT target_id, movie_id, avg(rating) AS score, count(*) AS support
    FROM neighbours JOIN cells ON user_id = neighbour_id GROUP BY ALL)"""

_RANK = "row_number() OVER (PARTITION BY target_id ORDER BY round(score, 9) DESC, movie_id)::INT"

_VISITOR_SCORES = f"{CELLS}, {VISITOR_TARGETS}, {neighbours()}, {SCORES}"

_EXCLUDE_RATED = "ANTI JOIN targets USING (target_id, movie_id)"

UNSEEN = f"scores {_EXCLUDE_RATED} SEMI JOIN movies USING (movie_id)"


def top_twenty(candidates: str = "scores", owner: str = "user_id") -> str:
    """Build a query for the top 20 candidates per target, aliasing ``target_id`` to ``owner``."""
    return f"""SELECT target_id AS {owner}, {_RANK} AS rank, movie_id, score, support
FROM {candidates} QUALIFY rank <= 20"""


def _with_display_columns(recs_query: str) -> str:
    return f"""SELECT lists.*, title, genres, imdb_link, imdb_score
FROM ({recs_query}) lists JOIN movies USING (movie_id)"""


RECOMMEND_COSINE = f"""
WITH {CELLS}, {VISITOR_TARGETS}, {SAMPLED_USERS},
pool AS (FROM cells SEMI JOIN drawn USING (user_id)), {neighbours(pool="pool")}, {SCORES}
{_with_display_columns(top_twenty())}"""

RECOMMEND_PEARSON = f"""
WITH {CELLS}, {VISITOR_TARGETS}, pool AS (FROM cells WHERE {SAMPLE_HASH} < '66666666'),
{neighbours(pool="pool", measure="pearson")}, {SCORES}
{_with_display_columns(top_twenty())}"""

RECOMMEND_UNPERSONALISED = f"""
WITH {SAMPLED_USERS},
pool AS (SELECT *, {KNOWN_RATING} AS known FROM ratings SEMI JOIN drawn USING (user_id)),
fills AS (
    SELECT user_id AS target_id,
        (coalesce(sum({KNOWN_RATING}), 0) + (SELECT coalesce(sum(known), 0) FROM pool))
            / nullif(count({KNOWN_RATING}) + (SELECT count(known) FROM pool), 0) AS fill
    FROM visitors GROUP BY user_id),
neighbours AS (
    FROM fills JOIN drawn ON user_id <> target_id
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY user_id) <= 30),
scores AS (
    SELECT target_id, movie_id, avg(coalesce(known, fill)) AS score, count(*) AS support
    FROM neighbours JOIN pool USING (user_id) GROUP BY ALL)
{_with_display_columns(top_twenty())}"""

RECOMMEND_SESSIONS = f"""
WITH {CELLS}, {LATEST_ANSWERS},
targets AS (SELECT session_id AS target_id, movie_id, rating FROM latest_answers WHERE rating > 0),
{neighbours(others_only=False)}, {SCORES}
{_with_display_columns(top_twenty(owner="session_id"))}"""

RECOMMEND_EACH_SUBMIT = f"""
WITH {CELLS}, {SUBMITTED},
targets AS (
    SELECT struct_pack(session_id, submit_seq) AS target_id, movie_id, rating FROM submitted),
{neighbours(others_only=False)}, {SCORES}
SELECT unnest(submit), * EXCLUDE (submit) FROM ({_with_display_columns(top_twenty(owner="submit"))})"""

RECOMMEND_CSV_TO_CSV = f"""
WITH {_VISITOR_SCORES}
SELECT user_id, rank, nullif(title, '') AS title, nullif(genres, '') AS genres,
    nullif(imdb_link, '') AS imdb_link, imdb_score
FROM ({_with_display_columns(top_twenty())})"""

RECOMMEND_NEW_MOVIES = f"""
WITH {_VISITOR_SCORES},
candidates AS (
    FROM {UNSEEN} ANTI JOIN cells ON user_id = target_id AND cells.movie_id = scores.movie_id
    WHERE support >= 2)
{_with_display_columns(top_twenty("candidates"))}"""

RECOMMEND_EXISTING_USERS = f"""
WITH {CELLS}, pool AS (FROM cells QUALIFY count(*) OVER (PARTITION BY user_id) >= 20),
targets AS (SELECT user_id AS target_id, movie_id, rating FROM pool),
{neighbours(pool="pool")}, {SCORES}
{top_twenty(f"{UNSEEN} WHERE support >= 2")}"""

RECOMMEND_ITEM_BASED = f"""
WITH {VISITOR_TARGETS},
scores AS (
    SELECT target_id, other_id AS movie_id, sum(rating * correlation) AS score, count(*) AS support
    FROM targets JOIN ({MOVIE_PEARSON_NEIGHBOURS}) USING (movie_id) GROUP BY target_id, other_id)
{top_twenty(UNSEEN)}"""

RECOMMEND_WITH_FALLBACK = f"""
WITH {_VISITOR_SCORES}, {POPULAR},
fillers AS (
    SELECT target_id, movie_id, num_ratings
    FROM (SELECT DISTINCT user_id AS target_id FROM visitors), popular),
offers AS (
    SELECT *, 'neighbours' AS origin FROM {UNSEEN}
    UNION ALL BY NAME SELECT *, 'popular' AS origin FROM fillers
    ANTI JOIN targets USING (target_id, movie_id) ANTI JOIN scores USING (target_id, movie_id))
SELECT target_id AS user_id, row_number() OVER (PARTITION BY target_id
        ORDER BY origin, score DESC, num_ratings DESC, movie_id)::INT AS rank,
    movie_id, origin, score
FROM offers QUALIFY rank <= 20"""

RECOMMEND_PER_GENRE = f"""
WITH {_VISITOR_SCORES}, {MOVIE_GENRES}
SELECT target_id AS user_id, genre,
    row_number() OVER (PARTITION BY target_id, genre ORDER BY score DESC, movie_id)::INT AS rank,
    movie_id, score, support
FROM {UNSEEN} JOIN movie_genres USING (movie_id) QUALIFY rank <= 3"""

RECOMMENDATION_EXPOSURE = f"""
WITH {_VISITOR_SCORES}
SELECT movie_id, count(rank) AS times_listed, count(*) FILTER (rank = 1) AS times_first,
    avg(rank) AS avg_rank,
    (SELECT count(*) FROM cells WHERE cells.movie_id = movies.movie_id) AS num_raters
FROM movies LEFT JOIN ({top_twenty()}) USING (movie_id) GROUP BY movie_id"""

RECOMMENDATION_HOLDOUT_HITS = f"""
WITH {CELLS}, {VISITOR_TARGETS},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY rating DESC, movie_id) AS place
    FROM targets QUALIFY count(*) OVER (PARTITION BY target_id) >= 2),
shown AS (FROM ordered WHERE place > 1), {neighbours(targets="shown")}, {SCORES},
ranked AS (SELECT *, {_RANK} AS rank FROM scores ANTI JOIN shown USING (target_id, movie_id))
SELECT target_id AS user_id, movie_id, rating, score AS predicted, rank,
    coalesce(rank <= 20, false) AS hit
FROM ordered LEFT JOIN ranked USING (target_id, movie_id) WHERE place = 1"""

NEIGHBOUR_METHOD_AGREEMENT = f"""
WITH {CELLS}, {VISITOR_TARGETS},
{neighbours("by_cosine")}, {neighbours("by_pearson", measure="pearson")},
by_both AS (FROM by_cosine SEMI JOIN by_pearson USING (target_id, neighbour_id))
SELECT *, num_common / nullif(num_cosine + num_pearson - num_common, 0) AS jaccard
FROM (SELECT user_id,
        (SELECT count(*) FROM by_cosine WHERE target_id = user_id) AS num_cosine,
        (SELECT count(*) FROM by_pearson WHERE target_id = user_id) AS num_pearson,
        (SELECT count(*) FROM by_both WHERE target_id = user_id) AS num_common
    FROM (SELECT DISTINCT user_id FROM visitors))"""

POOL_SIZE_EFFECT = f"""
WITH {CELLS}, {VISITOR_TARGETS},
small_pool AS (FROM cells WHERE {SAMPLE_HASH} < '19999999'),
large_pool AS (FROM cells WHERE {SAMPLE_HASH} < '66666666'),
{neighbours("small", "small_pool")}, {neighbours("large", "large_pool")}, {neighbours("whole")},
chosen AS (
    SELECT 10 AS pool_percent, * FROM small UNION ALL SELECT 40, * FROM large
    UNION ALL SELECT 100, * FROM whole),
reach AS (
    SELECT target_id, pool_percent, count(DISTINCT movie_id) AS movies
    FROM chosen JOIN cells ON user_id = neighbour_id GROUP BY ALL)
SELECT target_id AS user_id, pool_percent, count(neighbour_id) AS num_neighbours,
    avg(chosen.similarity) AS avg_similarity, coalesce(any_value(movies), 0) AS num_candidates,
    count(whole.rank) AS num_in_full
FROM (SELECT DISTINCT user_id AS target_id, unnest([10, 40, 100]) AS pool_percent FROM visitors)
LEFT JOIN reach USING (target_id, pool_percent) LEFT JOIN chosen USING (target_id, pool_percent)
LEFT JOIN whole USING (target_id, neighbour_id) GROUP BY target_id, pool_percent"""

RECOMMENDER_BACKTEST = f"""
WITH firsts AS (
    FROM ratings WHERE rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_epoch, rating DESC) = 1),
cells AS (FROM firsts WHERE rated_epoch < 1704067200),
likes AS (SELECT user_id, movie_id, rating FROM firsts
    WHERE rated_epoch >= 1704067200 AND rating >= 4),
judged AS (SELECT user_id, count(*) AS num_liked FROM likes SEMI JOIN cells USING (user_id)
    GROUP BY ALL),
targets AS (
    SELECT user_id AS target_id, movie_id, rating FROM cells SEMI JOIN judged USING (user_id)),
{neighbours()}, {SCORES},
charts AS (SELECT user_id AS target_id, movie_id, score, 0 AS support
    FROM judged, (SELECT movie_id, count(*) AS score FROM cells GROUP BY ALL)),
lists AS (
    SELECT *, 'neighbours' AS method FROM ({top_twenty(f"scores {_EXCLUDE_RATED}")})
    UNION ALL SELECT *, 'popular' FROM ({top_twenty(f"charts {_EXCLUDE_RATED}")}))
SELECT user_id, method, count(rank) AS num_listed, num_liked, count(rating) AS num_hits,
    count(rating) / num_liked AS recall,
    coalesce(sum(1 / log2(rank + 1)) FILTER (rating IS NOT NULL), 0)
        / list_sum([1 / log2(place + 2) FOR place IN range(least(20, num_liked))]) AS ndcg
FROM judged CROSS JOIN (VALUES ('neighbours'), ('popular')) methods(method)
LEFT JOIN lists USING (user_id, method) LEFT JOIN likes USING (user_id, movie_id)
GROUP BY user_id, method, num_liked"""
