"""DuckDB reference SQL that computes the final state of each streaming sink table in a single batch."""

from reelkin.plans.archives_sql import COLON_RATINGS
from reelkin.plans.inputs_sql import (
    CURRENT,
    DATED,
    FINITE,
    NEIGHBOURS,
    latest_ratings_sql,
    similar_pairs_sql,
)

DISTINCT_RATINGS = f"SELECT DISTINCT * FROM ({COLON_RATINGS})"

USER_SUMMARIES = f"""
WITH {CURRENT}
SELECT user_id, count(*) AS rated, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at,
       list(movie_id ORDER BY rated_at DESC NULLS LAST, movie_id)[:10] AS recent_movies
FROM latest GROUP BY user_id
"""

CURRENT_SIMILARITIES = f"""
WITH {NEIGHBOURS}
SELECT movie_id AS movie_a, neighbour_id AS movie_b, score, co_ratings FROM link WHERE movie_id < neighbour_id
"""

DAILY_RATINGS = f"""
WITH {DATED}
SELECT movie_id, rated_at::DATE AS rated_day, count(*) AS rating_count, avg(rating) AS mean_rating
FROM dated WHERE loaded_on - rated_at::DATE <= 7 GROUP BY ALL
"""

TRENDING_MOVIES = f"""
WITH {DATED},
weekly AS (
    SELECT date_trunc('week', rated_at)::DATE AS week_start, movie_id, count(*) AS rating_count
    FROM dated GROUP BY ALL
),
risen AS (
    SELECT w.*, w.rating_count - coalesce(p.rating_count, 0) AS gain
    FROM weekly w LEFT JOIN weekly p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7
)
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id)::INT AS rank
FROM risen WHERE gain > 0 QUALIFY rank <= 10
"""

SESSIONS = f"""
WITH {DATED},
paused AS (
    SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTES AS opens
    FROM dated
),
labelled AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS n FROM paused)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS rating_count,
       count(DISTINCT movie_id) AS movie_count
FROM labelled GROUP BY user_id, n
"""

CO_RATINGS_WITHIN_HOUR = f"""
WITH {DATED}, timely AS (SELECT * FROM dated WHERE loaded_on - rated_at::DATE <= 7)
SELECT a.user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS rating_a, b.rating AS rating_b,
       greatest(a.rated_at, b.rated_at) AS paired_at
FROM timely a JOIN timely b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
WHERE abs(epoch_us(a.rated_at) - epoch_us(b.rated_at)) <= 3600e6
"""

SUGGESTIONS = f"""
WITH {FINITE},
known AS (SELECT * FROM finite WHERE loaded_on < DATE '2023-07-01'),
latest AS ({latest_ratings_sql("known")}),
liked AS (SELECT user_id, movie_id, rated_at FROM finite WHERE loaded_on >= DATE '2023-07-01' AND rating >= 4),
best AS (
    SELECT l.user_id, l.movie_id, arg_min(neighbour_id, rank) AS suggested_id, arg_min(score, rank) AS score
    FROM liked l JOIN ({similar_pairs_sql("latest")}) n ON n.movie_id = l.movie_id AND n.rank <= 10
    ANTI JOIN latest seen ON seen.user_id = l.user_id AND seen.movie_id = n.neighbour_id
    GROUP BY 1, 2
)
SELECT * FROM liked LEFT JOIN best USING (user_id, movie_id)
"""
