"""SQL fragments shared by the DuckDB reference queries. All use the default job settings."""

KNOWN_RATING = "CASE WHEN NOT isnan(rating) THEN rating END"

LABEL_TO_RATING = """CASE label WHEN 'Never Saw It' THEN 0e0 WHEN 'Bad' THEN 1e0 WHEN 'Meh' THEN 2e0
    WHEN 'Average' THEN 3e0 WHEN 'Good' THEN 4e0 WHEN 'Masterpiece' THEN 5e0 END"""

SAMPLE_HASH = "md5('42:' || user_id)"

BY_POPULARITY = "num_ratings DESC, avg_rating DESC NULLS LAST, movie_id"

CELLS = """cells AS (
    SELECT user_id, movie_id, max(rating) AS rating FROM ratings
    WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL)"""

VISITOR_TARGETS = """targets AS (
    SELECT user_id AS target_id, movie_id, max(rating) AS rating FROM visitors
    WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL)"""

STATS = f"""stats AS (
    SELECT movie_id, avg({KNOWN_RATING}) AS avg_rating, count(*) AS num_ratings
    FROM ratings GROUP BY ALL)"""

POPULAR = f"""{STATS},
popular AS (SELECT * FROM movies JOIN stats USING (movie_id) WHERE num_ratings >= 50)"""

MOVIE_GENRES = """movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '')"""

SAMPLED_USERS = f"""drawn AS (
    SELECT user_id FROM (SELECT DISTINCT user_id FROM ratings)
    QUALIFY row_number() OVER (ORDER BY {SAMPLE_HASH})
        <= (SELECT round_even(count(DISTINCT user_id) / 10, 0) FROM ratings))"""

LATEST_ANSWERS = f"""latest_answers AS (
    SELECT session_id, movie_id, seq, label, {LABEL_TO_RATING} AS rating FROM answers
    QUALIFY row_number() OVER (PARTITION BY session_id, movie_id ORDER BY seq DESC) = 1)"""

SUBMITTED = f"""submits AS (
    SELECT DISTINCT session_id, seq AS submit_seq, ts AS submitted_at
    FROM page_actions WHERE kind = 'submit'),
submitted AS (
    SELECT session_id, submit_seq, movie_id, {LABEL_TO_RATING} AS rating
    FROM submits JOIN answers USING (session_id) WHERE seq < submit_seq
    QUALIFY row_number() OVER (PARTITION BY session_id, submit_seq, movie_id ORDER BY seq DESC) = 1
        AND rating > 0)"""

CHANGES = """changes AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_epoch IS NOT NULL
        AND rating BETWEEN 0 AND 5)"""

STATS_WITH_FEED = f"""{CHANGES},
stats AS (
    SELECT movie_id, count(*) FILTER (is_new) AS added, count(*) AS num_ratings,
        avg({KNOWN_RATING}) AS avg_rating
    FROM (SELECT movie_id, rating, false AS is_new FROM ratings
        UNION ALL SELECT movie_id, rating, true FROM changes WHERE rating >= 0.5)
    GROUP BY ALL)"""


def lower_case(expr: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB lacks the dotted I and final sigma rules."""
    dotted_i_expr = f"replace({expr}, chr(304), 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def neighbours(
    name: str = "neighbours",
    pool: str = "cells",
    targets: str = "targets",
    measure: str = "cosine",
    others_only: bool = True,
) -> str:
    """Build a CTE of each target's 30 nearest users by scoring all pairs with a co-rated movie."""
    similarity = {
        "cosine": "dot / sqrt(own.squares * other.squares)",
        "pearson": """(size * dot - own.total * other.total) / sqrt(nullif(
            (size * own.squares - own.total ** 2)
            * (size * other.squares - other.total ** 2), 0))""",
    }[measure]
    return f"""{name} AS (
    SELECT target_id, user_id AS neighbour_id, {similarity} AS similarity, shared_movies,
        row_number() OVER (
            PARTITION BY target_id ORDER BY round(similarity, 9) DESC, user_id)::INT AS rank
    FROM (SELECT target_id, user_id, sum(t.rating * p.rating) AS dot, count(*) AS shared_movies
        FROM {targets} t JOIN {pool} p USING (movie_id) GROUP BY ALL)
    JOIN (SELECT target_id, sum(rating) AS total, sum(rating * rating) AS squares,
            (SELECT count(DISTINCT movie_id) FROM {pool})
                + count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM {pool})) AS size
        FROM {targets} GROUP BY target_id) own USING (target_id)
    JOIN (SELECT user_id, sum(rating) AS total, sum(rating * rating) AS squares
        FROM {pool} GROUP BY user_id) other USING (user_id)
    WHERE round(similarity, 9) > 0 AND {"user_id <> target_id" if others_only else "true"}
    QUALIFY rank <= 30)"""
