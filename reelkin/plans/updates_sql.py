"""DuckDB reference SQL that computes the final state of each incrementally maintained table in a single batch."""

from reelkin.plans.inputs_sql import (
    CATALOG,
    CURRENT,
    NEIGHBOURS,
    PAIRS_OF_VALID,
    RANKED_TITLES,
    VALID,
    latest_ratings_sql,
    similar_pairs_sql,
)

CURRENT_RATINGS = f"""
WITH {CURRENT}
SELECT * FROM latest
JOIN (SELECT user_id, movie_id, min(loaded_on) AS first_loaded_on FROM finite GROUP BY ALL)
USING (user_id, movie_id)
"""

CURRENT_CATALOG = f"""
WITH {CATALOG}
SELECT movie_id, entry_no, title, genres, entry_count, first_loaded_on FROM titles
JOIN (SELECT movie_id, count(*) AS entry_count, min(loaded_on) AS first_loaded_on FROM movies GROUP BY ALL)
USING (movie_id)
"""

SURVIVING_RATINGS = """
SELECT * FROM ratings r WHERE NOT EXISTS (
    SELECT 1 FROM rating_removals x
    WHERE x.user_id = r.user_id AND (x.movie_id IS NULL OR x.movie_id = r.movie_id)
      AND (r.rated_at IS NULL OR r.rated_at <= x.removed_at)
)
"""

SURVIVING_SIMILARITIES = f"""
WITH valid AS (
    SELECT * FROM ({SURVIVING_RATINGS}) WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
),
{PAIRS_OF_VALID}
SELECT * FROM pair
"""

LIST_CHANGES = f"""
WITH {NEIGHBOURS},
known AS (SELECT * FROM finite WHERE loaded_on < DATE '2023-12-01'),
old_latest AS ({latest_ratings_sql("known")}),
old_neighbour AS (SELECT * FROM ({similar_pairs_sql("old_latest")}) WHERE rank <= 10)
SELECT movie_id, neighbour_id,
       CASE WHEN o.rank IS NULL THEN 'added' WHEN n.rank IS NULL THEN 'dropped' ELSE 'moved' END AS change_type,
       o.rank AS old_rank, n.rank AS new_rank
FROM old_neighbour o FULL JOIN neighbour n USING (movie_id, neighbour_id) WHERE o.rank IS DISTINCT FROM n.rank
"""


def _release_validation_ctes(run_no: int, as_of_filter: str) -> str:
    """Build CTEs for a run's output, its validation against the previous live release, and the resulting live rows."""
    lines_cte = f"lines_{run_no}"
    validation_cte = f"verdict_{run_no}"
    previous_live_cte = f"live_{run_no - 1}"
    return f"""
    ratings_{run_no} AS (FROM ratings WHERE {as_of_filter}), movies_{run_no} AS (FROM movies WHERE {as_of_filter}),
    {lines_cte} AS (
        WITH ratings AS (FROM ratings_{run_no}), movies AS (FROM movies_{run_no}),
        {VALID}, {CATALOG}, {PAIRS_OF_VALID}, {RANKED_TITLES}
        SELECT title_a, co_ratings FROM published
    ),
    {validation_cte} AS (
        SELECT {run_no} AS run_no, *, line_count > 0 AND 10 * lost_titles <= live_titles AS released
        FROM (SELECT count(*) AS line_count, count(DISTINCT title_a) AS title_count FROM {lines_cte}),
             (SELECT count(DISTINCT title_a) AS lost_titles FROM {previous_live_cte} ANTI JOIN {lines_cte} USING (title_a)),
             (SELECT count(DISTINCT title_a) AS live_titles FROM {previous_live_cte})
    ),
    live_{run_no} AS (
        FROM {lines_cte} WHERE (SELECT released FROM {validation_cte})
        UNION ALL
        FROM {previous_live_cte} WHERE NOT (SELECT released FROM {validation_cte})
    ),
    report_{run_no} AS (
        SELECT * EXCLUDE live_titles
        FROM {validation_cte}, (SELECT coalesce(sum(co_ratings), 0)::BIGINT AS live_co_ratings FROM live_{run_no})
    )"""


RELEASE_DECISIONS = f"""
WITH live_0 AS (SELECT '' AS title_a, 0 AS co_ratings WHERE false),
{_release_validation_ctes(1, "loaded_on < DATE '2023-07-01'")},
{_release_validation_ctes(2, "loaded_on < DATE '2023-10-01'")},
{_release_validation_ctes(3, "true")}
FROM report_1 UNION ALL FROM report_2 UNION ALL FROM report_3
"""
