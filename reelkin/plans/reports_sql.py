"""What the audits and reports return, in DuckDB SQL."""

from reelkin.plans.estimates_sql import EXACT_COPYCATS
from reelkin.plans.inputs_sql import (
    CATALOG,
    CURRENT,
    DATED,
    GENRES,
    NEIGHBOURS,
    PAIRS_OF_VALID,
    RANKED_TITLES,
    VALID,
    similar_pairs_sql,
    pair_sums_sql,
)

RATING_DELIVERY_AUDIT = """
SELECT loaded_on, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR rating IS NULL) AS incomplete,
       count(*) FILTER (NOT isfinite(rating)) AS non_finite,
       count(*) FILTER (isfinite(rating) AND (rating < 0.5 OR rating > 5)) AS off_scale,
       count(*) FILTER (rated_at IS NULL) AS undated,
       count(*) FILTER (loaded_on - rated_at::DATE > 1) AS late,
       count(*) FILTER (copy_no > 1) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at ORDER BY loaded_on) AS copy_no
    FROM ratings
)
GROUP BY loaded_on
"""

CATALOG_AUDIT = f"""
WITH {CATALOG},
rated AS (SELECT movie_id, count(*) AS rating_rows FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
fault AS (
    SELECT movie_id, 'uncatalogued' AS issue FROM rated ANTI JOIN titles USING (movie_id)
    UNION ALL SELECT movie_id, 'unrated' FROM titles ANTI JOIN rated USING (movie_id)
    UNION ALL SELECT movie_id, 'blank_title' FROM titles WHERE title IS NULL OR title = ''
    UNION ALL SELECT movie_id, 'shared_title' FROM titles WHERE title <> ''
              QUALIFY count(*) OVER (PARTITION BY title) > 1
    UNION ALL SELECT movie_id, 'retitled' FROM movies WHERE movie_id IS NOT NULL
              GROUP BY movie_id HAVING count(DISTINCT title) > 1
)
SELECT movie_id, issue, coalesce(rating_rows, 0) AS rating_rows FROM fault LEFT JOIN rated USING (movie_id)
"""

RATING_BURSTS = f"""
WITH {DATED},
daily AS (
    SELECT movie_id, rated_at::DATE AS rated_day, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
    FROM dated GROUP BY ALL
)
SELECT d.movie_id, d.rated_day, d.raters, coalesce(sum(p.raters), 0)::BIGINT AS prior_raters, d.mean_rating
FROM daily d
LEFT JOIN daily p ON p.movie_id = d.movie_id AND p.rated_day BETWEEN d.rated_day - 28 AND d.rated_day - 1
WHERE d.raters >= 5 GROUP BY 1, 2, 3, 5 HAVING 28 * d.raters >= 10 * prior_raters
"""

STAGE_FUNNEL = f"""
WITH {VALID}, {CATALOG}, {PAIRS_OF_VALID}, {RANKED_TITLES}
SELECT (SELECT count(*) FROM ratings) AS input_rows,
       (SELECT count(*) FROM valid) AS valid_ratings,
       (SELECT count(DISTINCT user_id) FROM valid) AS histories,
       (SELECT coalesce(sum(co_ratings), 0)::BIGINT FROM stats) AS co_ratings,
       (SELECT count(*) FROM stats) AS movie_pairs,
       (SELECT count(*) FROM stats WHERE co_ratings > 10) AS supported,
       (SELECT count(*) FROM pair) AS similar_pairs,
       (SELECT count(*) FROM ranked WHERE rank <= 10) AS top_ten,
       (SELECT count(*) FROM published) AS published,
       (SELECT count(*) FROM ranked WHERE rank > 10 AND co_ratings >= 50) AS crowded_out
"""

THRESHOLD_SWEEP = f"""
WITH {VALID}, {PAIRS_OF_VALID},
grid AS (
    SELECT support_above, unnest([0.9, 0.95, 0.97, 0.99])::DOUBLE AS score_above
    FROM (SELECT unnest([5, 10, 25, 49, 100]) AS support_above)
),
pair_end AS (
    SELECT co_ratings, raw_score, unnest([movie_a, movie_b]) AS movie_id FROM stats
    WHERE isfinite(raw_score) AND co_ratings > 5
)
SELECT support_above, score_above, count(movie_id) // 2 AS pair_count, count(DISTINCT movie_id) AS movie_count
FROM grid LEFT JOIN pair_end ON co_ratings > support_above AND raw_score > score_above GROUP BY ALL
"""

FANOUT_PROFILE = f"""
WITH {VALID},
history AS (SELECT count(*) AS n FROM valid GROUP BY user_id),
band AS (
    SELECT pow(2, floor(log2(n + 0.5)))::BIGINT AS length_from, count(*) AS user_count,
           sum(n)::BIGINT AS rating_count, max(n) AS longest, sum(n * (n - 1) // 2)::BIGINT AS co_ratings
    FROM history GROUP BY 1
)
SELECT *, coalesce(co_ratings / nullif(sum(co_ratings) OVER (), 0), 0) AS work_share FROM band
"""

SCORE_STABILITY = f"""
WITH {CURRENT},
pair AS (SELECT * FROM ({pair_sums_sql("latest")}) WHERE movie_id < neighbour_id AND co_ratings >= 50 AND raw_score > 0.95),
co_rating AS MATERIALIZED (
    SELECT a.movie_id, b.movie_id AS neighbour_id, a.rating AS x, b.rating AS y
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
),
left_out AS (
    SELECT *, coalesce((sum_xy - x * y) / nullif(sqrt(sum_xx - x * x) * sqrt(sum_yy - y * y), 0), 0) AS cosine
    FROM pair JOIN co_rating USING (movie_id, neighbour_id)
)
SELECT movie_id AS movie_a, neighbour_id AS movie_b, round(raw_score, 4) AS score, co_ratings,
       sqrt((count(*) - 1) * var_pop(cosine)) AS standard_error, min(cosine) AS lowest_cosine,
       min(cosine) <= 0.95 AS is_fragile
FROM left_out GROUP BY 1, 2, 3, 4
"""

# With every copycat found. The search itself may miss a pair, which is rare.
DUPLICATE_ACCOUNT_IMPACT = f"""
WITH {NEIGHBOURS}, genuine AS (SELECT * FROM latest WHERE user_id NOT IN (SELECT user_b FROM ({EXACT_COPYCATS})))
SELECT movie_id AS movie_a, neighbour_id AS movie_b, link.score, link.co_ratings,
       coalesce(rest.co_ratings, 0) AS genuine_co_ratings, still.score IS NOT NULL AS survives
FROM link
LEFT JOIN ({pair_sums_sql("genuine")}) rest USING (movie_id, neighbour_id)
LEFT JOIN ({similar_pairs_sql("genuine")}) still USING (movie_id, neighbour_id)
WHERE movie_id < neighbour_id AND genuine_co_ratings < link.co_ratings
"""

MOVIE_SUMMARIES = f"""
WITH {CURRENT}, {CATALOG}
SELECT movie_id, coalesce(title, 'Unknown') AS title, count(rating) AS raters, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_pop(rating) AS rating_stddev,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM titles FULL JOIN latest USING (movie_id) GROUP BY 1, 2
"""

GENRE_PROFILES = f"""
WITH {CURRENT}, {GENRES},
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS history_length FROM latest)
SELECT user_id, genre, count(*) AS rated, avg(rating) AS mean_rating, count(*) / min(history_length) AS share,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1 AS is_favourite
FROM counted JOIN movie_genre USING (movie_id) GROUP BY user_id, genre
"""

GENRE_COVERAGE = f"""
WITH {NEIGHBOURS}, {GENRES}
SELECT g.genre, count(DISTINCT g.movie_id) AS movie_count, count(DISTINCT n.movie_id) AS with_list,
       count(DISTINCT g.movie_id) FILTER (g.movie_id IN (SELECT neighbour_id FROM neighbour)) AS listed,
       count(n.movie_id) AS links, count(same.genre) / nullif(count(n.movie_id), 0) AS same_genre_share
FROM movie_genre g LEFT JOIN neighbour n ON n.movie_id = g.movie_id
LEFT JOIN movie_genre same ON same.movie_id = n.neighbour_id AND same.genre = g.genre
GROUP BY g.genre
"""
