"""DuckDB reference SQL for the similar-titles pipeline and its intermediate stages."""

from reelkin.plans.inputs_sql import (
    CATALOG,
    HISTORY_ENTRIES,
    PAIRS_OF_VALID,
    RANKED_TITLES,
    VALID,
    similar_pairs_sql,
)

_PIPELINE_CTES = f"WITH {VALID}, {CATALOG}, {PAIRS_OF_VALID}, {RANKED_TITLES}"

VALID_RATINGS = f"WITH {VALID} SELECT user_id, movie_id, rating FROM valid"
HISTORIES = f"WITH {VALID} {HISTORY_ENTRIES}"
PAIR_STATS = f"{_PIPELINE_CTES} SELECT * FROM stats"
SUPPORTED_SCORES = f"{PAIR_STATS} WHERE co_ratings > 10"
ROUNDED_SCORES = f"SELECT movie_a, movie_b, round(raw_score, 4) AS score, co_ratings FROM ({SUPPORTED_SCORES})"
UNROUNDED_SIMILARITIES = (
    f"{SUPPORTED_SCORES} AND isfinite(raw_score) AND raw_score > 0.95"
)
SIMILARITIES = f"{_PIPELINE_CTES} SELECT * FROM pair"
CONFIDENT_PAIRS = f"{SIMILARITIES} WHERE co_ratings >= 50"
TITLED_SIMILARITIES = f"{_PIPELINE_CTES} SELECT * FROM titled"
TOP_TEN = f"{_PIPELINE_CTES} SELECT * FROM ranked WHERE rank <= 10"
SIMILAR_TITLES = f"{_PIPELINE_CTES} SELECT * FROM published"
PREVIEW = f"{SIMILAR_TITLES} ORDER BY title_a, rank LIMIT 30"

_EXPORT_CTES = f"""{_PIPELINE_CTES},
written AS (
    SELECT row_number() OVER (ORDER BY p.title_a, rank) AS line_pos,
           regexp_replace(p.title_a, '[\\t\\r\\n]', ' ', 'g') AS title_a,
           regexp_replace(p.title_b, '[\\t\\r\\n]', ' ', 'g') AS title_b,
           score, co_ratings
    FROM published p
)"""

WRITTEN_TITLES = f"{_EXPORT_CTES} SELECT * EXCLUDE line_pos FROM written"

EXPORTED_LINES = f"""{_EXPORT_CTES}
SELECT line_pos, concat_ws(chr(9), title_a, title_b, printf('%.4f', score), co_ratings) AS line FROM written
"""

CONFIDENT_NEIGHBOURS = f"""{_PIPELINE_CTES}
SELECT *, row_number() OVER (PARTITION BY movie_a ORDER BY score DESC, movie_b)::INT AS rank
FROM pair WHERE co_ratings >= 50 QUALIFY rank <= 10
"""

PUBLISHED_CO_RATINGS = f"""{_PIPELINE_CTES},
co_rating AS MATERIALIZED (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS rating_a, b.rating AS rating_b
    FROM entry a JOIN entry b ON a.user_id = b.user_id AND a.pos < b.pos
)
SELECT *, count(*) AS co_ratings FROM co_rating SEMI JOIN published USING (movie_a, movie_b) GROUP BY ALL
"""

SIMILAR_SUPPLIERS = f"""
WITH purchase AS (
    SELECT o_custkey AS user_id, l_suppkey AS movie_id, sum(l_quantity) AS rating
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL AND isfinite(l_quantity)
    GROUP BY ALL
)
SELECT movie_id AS supplier_a, neighbour_id AS supplier_b, score, co_ratings,
       row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, neighbour_id)::INT AS rank
FROM (SELECT * EXCLUDE rank FROM ({similar_pairs_sql("purchase", score_above=0.7)}))
WHERE movie_id < neighbour_id QUALIFY rank <= 10
"""
