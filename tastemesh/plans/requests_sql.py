"""DuckDB reference query for responses to recommendation requests."""

from tastemesh.plans.inputs_sql import CELLS, SAMPLED_USERS, neighbours
from tastemesh.plans.recommendations_sql import SCORES, UNSEEN, top_twenty

REQUEST_REPLIES = f"""
WITH {CELLS}, {SAMPLED_USERS}, pool AS (FROM cells SEMI JOIN drawn USING (user_id)),
targets AS (
    SELECT submission_id AS target_id, movie_id, max(rating) AS rating
    FROM (SELECT submission_id, unnest(records, recursive := true) FROM submissions)
    WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 GROUP BY ALL),
{neighbours(pool="pool", others_only=False)}, {SCORES},
lists AS (
    SELECT submission_id, list(movie_id ORDER BY rank) AS ids, list(score ORDER BY rank) AS means,
        list(title ORDER BY rank) AS names
    FROM ({top_twenty(UNSEEN, "submission_id")}) JOIN movies USING (movie_id) GROUP BY ALL)
SELECT submission_id,
    CASE WHEN submission_id NOT IN (SELECT target_id FROM targets) THEN 'nothing_rated'
        WHEN ids IS NULL THEN 'no_match' ELSE 'ok' END AS status,
    coalesce(ids, []) AS movie_ids, coalesce(means, []) AS scores, coalesce(names, []) AS titles
FROM (SELECT DISTINCT submission_id FROM submissions) LEFT JOIN lists USING (submission_id)"""
