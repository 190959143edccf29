"""DuckDB reference queries for the session streams' results after all input is processed."""

from tastemesh.plans.inputs_sql import CELLS, LATEST_ANSWERS, SUBMITTED, neighbours
from tastemesh.plans.recommendations_sql import SCORES, top_twenty

STREAM_SESSION_RATINGS = f"WITH {LATEST_ANSWERS} SELECT * FROM latest_answers"

STREAM_SUBMIT_RATINGS = f"""
WITH {SUBMITTED}
SELECT session_id, submit_seq, make_timestamp(epoch_us(submitted_at)) AS submitted_at,
    coalesce(movie_ids, []) AS movie_ids, coalesce(stars, []) AS stars
FROM submits LEFT JOIN (
    SELECT session_id, submit_seq, list(movie_id ORDER BY movie_id) AS movie_ids,
        list(rating ORDER BY movie_id) AS stars
    FROM submitted GROUP BY ALL) USING (session_id, submit_seq)"""

STREAM_RECOMMEND_SUBMISSIONS = f"""
WITH {CELLS},
targets AS (
    SELECT submission_id AS target_id, movie_id, max(rating) AS rating
    FROM (SELECT submission_id, unnest(records, recursive := true) FROM submissions)
    WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 GROUP BY ALL),
{neighbours(others_only=False)}, {SCORES}
SELECT lists.*, title
FROM ({top_twenty(owner="submission_id")}) lists JOIN movies USING (movie_id)"""
