"""DuckDB reference queries for the onboarding jobs, except the randomized slate jobs."""

from tastemesh.plans.inputs_sql import BY_POPULARITY, LATEST_ANSWERS, POPULAR, SUBMITTED

GENRE_CANDIDATES = f"""
WITH {POPULAR}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY {BY_POPULARITY})::INT AS rank,
    movie_id, title, num_ratings, avg_rating
FROM (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies)
JOIN popular ON contains(genres, genre)"""

MOVIE_CARDS = """
SELECT session_id, movie_id,
    row_number() OVER (PARTITION BY session_id ORDER BY first_seq)::INT AS card_no,
    title, imdb_link, coalesce(nullif(poster, ''), 'default_image.jpeg') AS poster
FROM (SELECT session_id, movie_id, min(seq) AS first_seq FROM answers GROUP BY ALL)
JOIN movies USING (movie_id)"""

NEXT_UNSHOWN_TITLES = f"""
WITH {POPULAR},
shown AS (SELECT DISTINCT session_id, title FROM answers JOIN movies USING (movie_id))
SELECT session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY {BY_POPULARITY})::INT AS rank,
    movie_id, title, num_ratings
FROM (SELECT DISTINCT session_id FROM answers) sessions, popular
WHERE NOT EXISTS (FROM shown
    WHERE shown.session_id = sessions.session_id AND shown.title IS NOT DISTINCT FROM popular.title)
QUALIFY rank <= 3"""

LATEST_SESSION_RATINGS = f"""
WITH {LATEST_ANSWERS}
SELECT * FROM latest_answers
JOIN (SELECT session_id, movie_id, count(DISTINCT seq) AS num_answers FROM answers GROUP BY ALL)
USING (session_id, movie_id)"""

SUBMIT_RATINGS = f"""
WITH {SUBMITTED}
SELECT session_id, submit_seq, movie_id,
    (SELECT coalesce(max(user_id), -1) FROM ratings) + 1 + session_id AS user_id, rating
FROM submitted"""

SUBMISSION_RECORDS = """
WITH records AS (
    SELECT submission_id, generate_subscripts(records, 1)::INT AS record_no,
        unnest(records, recursive := true)
    FROM (SELECT DISTINCT * FROM submissions))
SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'incomplete'
    WHEN rating = 0 THEN 'unseen' WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'off_scale'
    ELSE 'ok' END AS status
FROM records"""

SESSION_FUNNEL = f"""
WITH {LATEST_ANSWERS}, {SUBMITTED},
sessions AS (
    SELECT session_id, make_timestamp(min(epoch_us(ts)))::DATE AS start_date
    FROM (FROM answers UNION ALL BY NAME FROM page_actions) GROUP BY session_id),
empty_submits AS (FROM submits ANTI JOIN submitted USING (session_id, submit_seq))
SELECT start_date, count(*) AS num_sessions,
    count(*) FILTER (session_id IN (SELECT session_id FROM page_actions WHERE kind = 'refresh'))
        AS refreshed,
    count(*) FILTER (session_id IN (SELECT session_id FROM latest_answers WHERE rating > 0))
        AS rated,
    count(*) FILTER (session_id IN (SELECT session_id FROM submits)) AS submitted,
    count(*) FILTER (session_id IN (SELECT session_id FROM empty_submits)) AS submitted_empty
FROM sessions GROUP BY start_date"""

SEED_MOVIE_RECOGNITION = f"""
WITH {LATEST_ANSWERS}
SELECT movie_id, title, count(*) AS num_shown, count(*) FILTER (rating > 0) AS num_rated,
    count(*) FILTER (rating = 0) AS num_unseen, num_rated / num_shown AS known_share,
    avg(rating) FILTER (rating > 0) AS avg_rating,
    stddev_pop(rating) FILTER (rating > 0) AS stddev_rating
FROM latest_answers LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""
