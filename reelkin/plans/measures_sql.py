"""DuckDB reference SQL for the queries that use alternative similarity measures."""

from reelkin.plans.inputs_sql import (
    COMMON_RATERS,
    CURRENT,
    DATED,
    NEIGHBOURS,
    latest_ratings_sql,
    similar_pairs_sql,
)

MOVIE_NEIGHBOURS = f"WITH {NEIGHBOURS} SELECT * FROM neighbour"

CORRELATIONS = f"""
WITH {CURRENT}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, corr(a.rating, b.rating) AS correlation,
       count(*) AS co_ratings
FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2
HAVING co_ratings > 10 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
   AND round(correlation, 9) > 0.3
"""

ADJUSTED_COSINES = f"""
WITH {CURRENT},
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM latest)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       sum(a.x * b.x) / nullif(sqrt(sum(a.x * a.x)) * sqrt(sum(b.x * b.x)), 0) AS similarity,
       count(*) AS co_ratings
FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING co_ratings > 10 AND round(similarity, 9) > 0.3
"""

FULL_COSINES = f"""
WITH {CURRENT},
normed AS (
    SELECT *, sqrt(sum(rating * rating) OVER movie) AS norm, count(*) OVER movie AS raters
    FROM latest WINDOW movie AS (PARTITION BY movie_id) QUALIFY norm > 0
)
SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.rating * b.rating) / min(a.norm * b.norm) AS similarity,
       count(*) AS co_ratings, min(least(a.raters, b.raters)) AS fewer_raters
FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY 1, 2
"""

FULL_COSINE_NEIGHBOURS = f"""
SELECT * EXCLUDE fewer_raters,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank
FROM ({FULL_COSINES}) WHERE similarity > 0 QUALIFY rank <= 10
"""

SHRUNK_NEIGHBOURS = f"""
WITH {NEIGHBOURS},
shrunk AS (SELECT * EXCLUDE rank, score * co_ratings / (co_ratings + 50) AS shrunk_score FROM link)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(shrunk_score, 9) DESC, neighbour_id)::INT AS rank
FROM shrunk QUALIFY rank <= 10
"""

_PAIR_COUNTS = f"""{COMMON_RATERS},
sized AS (
    SELECT common.*, x.raters::DOUBLE AS a, y.raters::DOUBLE AS b, co_raters::DOUBLE AS c,
           (SELECT count(DISTINCT user_id) FROM audience) AS n
    FROM common JOIN audience_size x ON x.movie_id = movie_a JOIN audience_size y ON y.movie_id = movie_b
    WHERE co_raters > 10
)"""

AUDIENCE_OVERLAP = f"""
WITH {_PAIR_COUNTS}
SELECT movie_a, movie_b, co_raters, c / (a + b - c) AS jaccard, c / a AS confidence_ab, c / b AS confidence_ba,
       c * n / (a * b) AS lift
FROM sized
"""

LOG_LIKELIHOOD_NEIGHBOURS = f"""
WITH {_PAIR_COUNTS},
scored AS (
    SELECT movie_a, movie_b, co_raters,
           2 * list_sum(list_transform(
               [[c, a * b], [a - c, a * (n - b)], [b - c, (n - a) * b], [n - a - b + c, (n - a) * (n - b)]],
               lambda cell: cell[1] * ln(nullif(cell[1], 0) * n / cell[2])
           )) AS llr
    FROM sized WHERE c * n > a * b AND llr > 10
),
link AS (
    SELECT movie_a AS movie_id, movie_b AS neighbour_id, co_raters, llr FROM scored
    UNION ALL SELECT movie_b, movie_a, co_raters, llr FROM scored
)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(llr, 6) DESC, neighbour_id)::INT AS rank
FROM link QUALIFY rank <= 10
"""

TIME_DECAYED_SIMILARITIES = f"""
WITH {CURRENT},
aged AS (SELECT *, max(rated_at::DATE) OVER () - rated_at::DATE AS age FROM latest WHERE rated_at IS NOT NULL),
weighted AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS x, b.rating AS y,
           pow(0.5, greatest(a.age, b.age) / 365) AS w
    FROM aged a JOIN aged b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
)
SELECT movie_a, movie_b, sum(w * x * y) / nullif(sqrt(sum(w * x * x)) * sqrt(sum(w * y * y)), 0) AS similarity,
       sum(w) AS total_weight, count(*) AS co_ratings
FROM weighted GROUP BY 1, 2 HAVING co_ratings > 10 AND round(similarity, 9) > 0.95
"""

YEARLY_SIMILARITIES = f"""
WITH {DATED},
by_year AS (
    SELECT [year(rated_at), user_id] AS user_id, [year(rated_at), movie_id] AS movie_id, rating, rated_at
    FROM dated
),
latest AS ({latest_ratings_sql("by_year")}),
pair AS (
    SELECT movie_id[1]::INT AS rated_year, movie_id[2] AS movie_a, neighbour_id[2] AS movie_b, score, co_ratings
    FROM ({similar_pairs_sql("latest")}) WHERE movie_a < movie_b
)
SELECT p.*, earlier.score AS previous_score
FROM pair p LEFT JOIN pair earlier
    ON earlier.movie_a = p.movie_a AND earlier.movie_b = p.movie_b AND earlier.rated_year = p.rated_year - 1
"""

SIMILAR_USERS = f"""
WITH {CURRENT},
active AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY user_id) > 10),
swapped AS (SELECT a.movie_id AS user_id, a.user_id AS movie_id, rating FROM active a)
SELECT movie_id AS user_id, * EXCLUDE movie_id FROM ({similar_pairs_sql("swapped")}) WHERE rank <= 10
"""


def _extend_itemsets_sql(itemsets_table: str) -> str:
    return f"""
    SELECT s.user_id, list_append(s.ids, l.movie_id) AS ids
    FROM (SELECT * FROM {itemsets_table} QUALIFY count(*) OVER (PARTITION BY ids) >= 50) s
    JOIN liked l ON l.user_id = s.user_id AND l.movie_id > s.ids[-1]"""


FREQUENT_MOVIE_SETS = f"""
WITH {CURRENT},
liked AS (SELECT user_id, movie_id, [movie_id] AS ids FROM latest WHERE rating >= 4),
two AS ({_extend_itemsets_sql("liked")}),
three AS ({_extend_itemsets_sql("two")}),
four AS ({_extend_itemsets_sql("three")})
SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INT AS set_size, count(*) AS fans
FROM (FROM two UNION ALL FROM three UNION ALL FROM four) GROUP BY ALL HAVING fans >= 50
"""
