"""DuckDB reference SQL for bias-adjusted mean ratings, the only learned result with an exact reference."""

from reelkin.plans.inputs_sql import CURRENT


def _offset_pass_sql(iteration: int) -> str:
    return f"""
movie_{iteration} AS MATERIALIZED (
    SELECT movie_id, sum(surplus - shift) / (count(*) + 10) AS shift
    FROM centred JOIN user_{iteration - 1} USING (user_id) GROUP BY movie_id
),
user_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(surplus - shift) / (count(*) + 5) AS shift
    FROM centred JOIN movie_{iteration} USING (movie_id) GROUP BY user_id
)"""


ADJUSTED_MEANS = f"""
WITH {CURRENT},
centred AS MATERIALIZED (SELECT *, avg(rating) OVER () AS overall, rating - overall AS surplus FROM latest),
user_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM latest),
{",".join(_offset_pass_sql(iteration) for iteration in range(1, 11))}
SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating, min(overall + shift) AS adjusted_mean
FROM centred JOIN movie_10 USING (movie_id) GROUP BY movie_id
"""
