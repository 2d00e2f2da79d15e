"""DuckDB reference SQL for the recommendation queries."""

from reelkin.plans.inputs_sql import (
    AUDIENCES,
    CURRENT,
    FINITE,
    GENRES,
    NEIGHBOURS,
    SPLIT,
    latest_ratings_sql,
    similar_pairs_sql,
)

RECOMMENDATION_CANDIDATES = f"""
WITH {NEIGHBOURS},
gift AS (
    SELECT user_id, neighbour_id AS movie_id, l.movie_id AS liked_id, score * rating AS amount
    FROM latest l JOIN neighbour n ON n.movie_id = l.movie_id WHERE rating >= 4
)
SELECT user_id, movie_id, sum(amount) AS strength,
       first(liked_id ORDER BY round(amount, 6) DESC, liked_id) AS because_of
FROM gift ANTI JOIN latest USING (user_id, movie_id) GROUP BY ALL
"""

USER_RECOMMENDATIONS = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(strength, 6) DESC, movie_id)::INT AS rank
FROM ({RECOMMENDATION_CANDIDATES}) QUALIFY rank <= 10
"""

TWO_HOP_NEIGHBOURS = f"""
WITH {NEIGHBOURS},
candidate AS (
    SELECT a.movie_id, b.neighbour_id AS candidate_id, count(*)::INT AS path_count,
           sum(a.score * b.score) AS strength
    FROM neighbour a JOIN neighbour b ON b.movie_id = a.neighbour_id AND b.neighbour_id <> a.movie_id
    ANTI JOIN neighbour own ON own.movie_id = a.movie_id AND own.neighbour_id = b.neighbour_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(strength, 8) DESC, candidate_id)::INT AS rank
FROM candidate QUALIFY rank <= 10
"""


def _diverse_pick_cte(pick_no: int) -> str:
    return f"""
picks_{pick_no} AS MATERIALIZED (
    FROM picks_{pick_no - 1}
    UNION ALL
    SELECT movie_id, {pick_no}, neighbour_id, score
    FROM (
        SELECT c.movie_id, c.neighbour_id, c.score, c.score - coalesce(max(alike.score), 0) / 2 AS merit
        FROM (SELECT * FROM link ANTI JOIN picks_{pick_no - 1} USING (movie_id, neighbour_id)) c
        LEFT JOIN picks_{pick_no - 1} p ON p.movie_id = c.movie_id
        LEFT JOIN link alike ON alike.movie_id = p.neighbour_id AND alike.neighbour_id = c.neighbour_id
        GROUP BY 1, 2, 3
    )
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY round(merit, 6) DESC, neighbour_id) = 1
)"""


DIVERSE_NEIGHBOURS = f"""
WITH {NEIGHBOURS},
picks_0 AS (SELECT movie_id, 0 AS pick_no, neighbour_id, score FROM link WHERE false),
{",".join(_diverse_pick_cte(pick_no) for pick_no in range(1, 6))}
SELECT * FROM picks_5
"""

COLD_START_NEIGHBOURS = f"""
WITH {AUDIENCES}, {GENRES},
tagged AS (
    SELECT movie_id, genre, coalesce(raters, 0) AS raters, count(*) OVER (PARTITION BY movie_id) AS genres
    FROM movie_genre LEFT JOIN audience_size USING (movie_id)
),
candidate AS (
    SELECT c.movie_id, e.movie_id AS neighbour_id,
           count(*) / (min(c.genres + e.genres) - count(*)) AS genre_overlap, min(e.raters) AS neighbour_raters
    FROM tagged c JOIN tagged e ON c.genre = e.genre WHERE c.raters <= 10 AND e.raters >= 50 GROUP BY 1, 2
)
SELECT *, row_number() OVER (
    PARTITION BY movie_id ORDER BY genre_overlap DESC, neighbour_raters DESC, neighbour_id)::INT AS rank
FROM candidate QUALIFY rank <= 10
"""

GENRE_TOP_MOVIES = f"""
WITH {CURRENT}, {GENRES},
damped AS (
    SELECT movie_id, count(*) AS raters,
           (sum(rating) + 50 * (SELECT avg(rating) FROM latest)) / (count(*) + 50) AS damped_mean
    FROM latest GROUP BY movie_id
)
SELECT genre, movie_id, coalesce(title, 'Unknown') AS title, raters, damped_mean,
       row_number() OVER (PARTITION BY genre ORDER BY round(damped_mean, 9) DESC, movie_id)::INT AS rank
FROM damped JOIN movie_genre USING (movie_id) JOIN titles USING (movie_id) QUALIFY rank <= 10
"""

RATED_NEXT = f"""
WITH {CURRENT},
step AS (
    SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) AS next_id
    FROM latest WHERE rated_at IS NOT NULL
),
counted AS (SELECT *, count(*) AS transitions FROM step WHERE next_id IS NOT NULL GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY movie_id) AS share,
       row_number() OVER (PARTITION BY movie_id ORDER BY transitions DESC, next_id)::INT AS rank
FROM counted QUALIFY rank <= 10
"""

NEIGHBOUR_PREDICTIONS = f"""
WITH {SPLIT}, link AS ({similar_pairs_sql("training")})
SELECT h.*, sum(score * t.rating) / sum(score) AS prediction, count(score)::INT AS movies_used
FROM held_out h JOIN training t ON t.user_id = h.user_id
LEFT JOIN link l ON l.movie_id = h.movie_id AND l.neighbour_id = t.movie_id
GROUP BY ALL
"""

SLOPE_ONE_PREDICTIONS = f"""
WITH {SPLIT},
difference AS (
    SELECT a.movie_id, b.movie_id AS known_id, count(*) AS n, avg(a.rating - b.rating) AS d
    FROM training a JOIN training b ON a.user_id = b.user_id GROUP BY ALL HAVING n > 10
)
SELECT h.*, if(count(n) > 0, least(greatest(sum(n * (t.rating + d)) / sum(n), 0.5), 5), NULL) AS prediction,
       count(n)::INT AS movies_used
FROM held_out h JOIN training t ON t.user_id = h.user_id
LEFT JOIN difference x ON x.movie_id = h.movie_id AND x.known_id = t.movie_id
GROUP BY ALL
"""

RECOMMENDATION_QUALITY = f"""
WITH {SPLIT}, link AS ({similar_pairs_sql("training")}),
chart AS (
    SELECT movie_id, count(*) AS raters, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
    FROM training GROUP BY movie_id
),
candidate AS (
    SELECT 'neighbours' AS method, user_id, neighbour_id AS movie_id, round(sum(score), 4) AS strength
    FROM training t JOIN link l ON l.movie_id = t.movie_id AND l.rank <= 10 GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'popular', user_id, movie_id, raters
    FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM training GROUP BY user_id)
    JOIN chart USING (place)
),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY method, user_id ORDER BY strength DESC, movie_id) AS rank
    FROM candidate ANTI JOIN training USING (user_id, movie_id) QUALIFY rank <= 10
),
hit AS (SELECT * FROM listed SEMI JOIN held_out USING (user_id, movie_id))
SELECT method, (SELECT count(*) FROM held_out) AS tested_users, count(rank) AS hits,
       count(rank) / (SELECT nullif(count(*), 0) FROM held_out) AS hit_rate,
       coalesce(sum(1 / log2(rank + 1)), 0) / (SELECT nullif(count(*), 0) FROM held_out) AS ndcg
FROM (VALUES ('neighbours'), ('popular')) methods(method) LEFT JOIN hit USING (method)
GROUP BY method
"""


def _ageing_backtest_sql(built_on: str) -> str:
    return f"""(
WITH {FINITE},
known AS (SELECT * FROM finite WHERE loaded_on < DATE '{built_on}'),
old_latest AS ({latest_ratings_sql("known")}),
old_neighbour AS (SELECT * FROM ({similar_pairs_sql("old_latest")}) WHERE rank <= 10),
discovery AS (SELECT user_id, movie_id, min(loaded_on) AS found_on FROM finite GROUP BY ALL),
foreseen AS (
    SELECT user_id, neighbour_id AS movie_id, min(found_on) AS since
    FROM discovery JOIN old_neighbour USING (movie_id) GROUP BY ALL
),
test AS (SELECT * FROM discovery QUALIFY found_on > min(found_on) OVER (PARTITION BY user_id))
SELECT DATE '{built_on}' AS built_on, date_trunc('month', found_on)::DATE AS month_start, count(*) AS tests,
       count(*) FILTER (since < found_on) AS hits, hits / tests AS hit_rate
FROM test LEFT JOIN foreseen USING (user_id, movie_id)
WHERE found_on >= DATE '{built_on}'
GROUP BY month_start
)"""


LIST_AGEING = " UNION ALL ".join(
    map(_ageing_backtest_sql, ["2022-01-01", "2022-07-01", "2023-01-01", "2023-07-01"])
)
