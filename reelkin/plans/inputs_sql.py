"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They use straightforward self-joins and window functions and share no code with the Spark implementation.
"""

VALID = """
valid AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)"""

FINITE = """
finite AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

DATED = f"""{FINITE},
dated AS (SELECT * FROM finite WHERE rated_at IS NOT NULL)"""

AUDIENCES = f"""{FINITE},
audience AS (SELECT DISTINCT user_id, movie_id FROM finite),
audience_size AS (SELECT movie_id, count(*) AS raters FROM audience GROUP BY movie_id)"""

COMMON_RATERS = f"""{AUDIENCES},
common AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS co_raters
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY ALL
)"""

CATALOG = """
titles AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY entry_no DESC) = 1
)"""

GENRES = f"""{CATALOG},
movie_genre AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM titles)
    WHERE genre <> ''
)"""

_SUMS = """count(*) AS co_ratings,
           sum(a.rating * a.rating) AS sum_xx,
           sum(b.rating * b.rating) AS sum_yy,
           sum(a.rating * b.rating) AS sum_xy,
           if(sqrt(sum_xx) * sqrt(sum_yy) = 0, 0, sum_xy / (sqrt(sum_xx) * sqrt(sum_yy))) AS raw_score"""

# Requires a preceding ``valid`` CTE. Every pair of rows from the same user counts as a co-rating.
PAIRS_OF_VALID = f"""
entry AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, rating) AS pos FROM valid),
stats AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, {_SUMS}
    FROM entry a JOIN entry b ON a.user_id = b.user_id AND a.pos < b.pos
    GROUP BY 1, 2
),
pair AS (
    SELECT movie_a, movie_b, round(raw_score, 4) AS score, co_ratings FROM stats
    WHERE co_ratings > 10 AND isfinite(raw_score) AND raw_score > 0.95
)"""

# Requires preceding ``pair`` and ``titles`` CTEs.
RANKED_TITLES = """
titled AS (
    SELECT movie_a, movie_b, coalesce(a.title, 'Unknown') AS title_a, coalesce(b.title, 'Unknown') AS title_b,
           score, co_ratings
    FROM pair LEFT JOIN titles a ON a.movie_id = movie_a LEFT JOIN titles b ON b.movie_id = movie_b
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title_a ORDER BY score DESC, movie_b, movie_a)::INT AS rank
    FROM titled
),
published AS (SELECT * FROM ranked WHERE rank <= 10 AND co_ratings >= 50)"""

HISTORY_ENTRIES = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, rating)::INT AS entry_pos,
       movie_id, rating, count(*) OVER (PARTITION BY user_id)::INT AS history_length
FROM valid"""


def latest_ratings_sql(source: str) -> str:
    """Return SQL that selects the latest rating per user and movie from ``source``."""
    return f"""
    SELECT user_id, movie_id, rating, rated_at FROM {source}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
    """


def pair_sums_sql(source: str) -> str:
    """Return SQL for the sums and cosine similarity of all co-rated pairs, in both directions.

    ``source`` must have one rating per user and movie.
    """
    return f"""
    SELECT a.movie_id, b.movie_id AS neighbour_id, {_SUMS}
    FROM {source} a JOIN {source} b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2
    """


def similar_pairs_sql(source: str, score_above: float = 0.95) -> str:
    """Return SQL for the pairs above the support and score thresholds, ranked per movie."""
    return f"""
    SELECT movie_id, neighbour_id, round(raw_score, 4) AS score, co_ratings,
           row_number() OVER (PARTITION BY movie_id ORDER BY round(raw_score, 4) DESC, neighbour_id)::INT AS rank
    FROM ({pair_sums_sql(source)}) WHERE co_ratings > 10 AND raw_score > {score_above}
    """


CURRENT = f"""{FINITE},
latest AS ({latest_ratings_sql("finite")})"""

NEIGHBOURS = f"""{CURRENT},
link AS ({similar_pairs_sql("latest")}),
neighbour AS (SELECT * FROM link WHERE rank <= 10)"""

SPLIT = f"""{CURRENT},
held_out AS (
    SELECT user_id, movie_id, rating FROM latest
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
        AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC) = 1
),
training AS (SELECT * FROM latest ANTI JOIN held_out USING (user_id, movie_id))"""
