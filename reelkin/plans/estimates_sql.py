"""DuckDB reference SQL for the exact results that the approximate queries estimate."""

from reelkin.plans.inputs_sql import AUDIENCES, COMMON_RATERS, CURRENT, DATED, GENRES

FREQUENT_PAIRS = f"""
WITH {COMMON_RATERS} SELECT * FROM common QUALIFY co_raters * 10000 >= sum(co_raters) OVER ()
"""

EXACT_COSINES = f"""
WITH {CURRENT}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS support,
       coalesce(sum(a.rating * b.rating)
                / nullif(sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)), 0), 0) AS cosine
FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
"""

EXACT_COPYCATS = f"""
WITH {AUDIENCES},
long_history AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM audience QUALIFY n >= 20)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*)::INT AS shared_movies,
       count(*) / (min(a.n + b.n) - count(*)) AS jaccard
FROM long_history a JOIN long_history b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING jaccard >= 0.8
"""

EXACT_GENRE_REACH = f"""
WITH {DATED}, {GENRES}
SELECT genre, period, count(DISTINCT user_id) AS raters, count(*) AS rating_count
FROM (SELECT *, unnest([strftime(rated_at, '%Y-%m'), 'all']) AS period FROM dated)
JOIN movie_genre USING (movie_id) GROUP BY ALL
"""
