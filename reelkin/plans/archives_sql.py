"""DuckDB reference SQL for the queries over the archived text files."""

from reelkin.plans.inputs_sql import (
    HISTORY_ENTRIES,
    PAIRS_OF_VALID,
    RANKED_TITLES,
    latest_ratings_sql,
    pair_sums_sql,
)


def _parse_id_sql(field: str) -> str:
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), TRY_CAST({field} AS BIGINT), NULL)"


def _rating_lines_sql(table: str, delimiter: str) -> str:
    return f"""
    SELECT *, CASE WHEN coalesce(array_to_string(f[3:], ''), '') = '' THEN 'short'
                   WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                   WHEN regexp_full_match(stars, '[+-]?(NaN|Infinity)') THEN 'non_finite'
                   WHEN regexp_full_match(stars, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'ok'
                   ELSE 'bad_rating' END AS outcome
    FROM (
        SELECT line_no, file_name, string_split(line, {delimiter}) AS f,
               {_parse_id_sql("f[1]")} AS user_id, {_parse_id_sql("f[2]")} AS movie_id,
               trim(f[3], concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))) AS stars
        FROM {table}
    )"""


def _ratings_sql(lines_query: str) -> str:
    return f"""
    SELECT user_id, movie_id, TRY_CAST(stars AS DOUBLE) AS rating,
           make_timestamp(if(regexp_full_match(f[4], '[0-9]{{1,10}}'), f[4], NULL)::BIGINT * 1000000) AS rated_at
    FROM ({lines_query}) WHERE outcome IN ('ok', 'non_finite')"""


def _titles_sql(table: str, delimiter: str) -> str:
    characters = "list_transform(regexp_extract_all(hex(line), '..'), lambda byte: chr(('0x' || byte)::INT))"
    return f"""
    SELECT {_parse_id_sql("f[1]")} AS movie_id, arg_max(f[2], line_no) AS title
    FROM (SELECT line_no, string_split(array_to_string({characters}, ''), {delimiter}) AS f FROM {table})
    WHERE array_to_string(f[2:], '') <> '' AND movie_id IS NOT NULL
    GROUP BY 1"""


def _match_keys_sql(titles_query: str) -> str:
    words = r"regexp_extract_all(lower(title), '[\p{L}0-9]+')"
    key = f"array_to_string(list_filter({words}, lambda word: word NOT IN ('the', 'a')), ' ')"
    return f"SELECT movie_id, nullif({key}, '') AS title_key FROM ({titles_query})"


_COLON_LINES = _rating_lines_sql("rating_lines", "'::'")
_TAB_LINES = _rating_lines_sql("rating_tab_lines", "chr(9)")

COLON_RATINGS = _ratings_sql(_COLON_LINES)
TAB_RATINGS = _ratings_sql(_TAB_LINES)
COLON_TRIPLES = f"SELECT user_id, movie_id, rating FROM ({COLON_RATINGS})"
TAB_TRIPLES = f"SELECT user_id, movie_id, rating FROM ({TAB_RATINGS})"
COLON_TITLES = _titles_sql("movie_lines", "'::'")
PIPE_TITLES = _titles_sql("movie_pipe_lines", "'|'")

_COLON_JOB = f"WITH valid AS ({COLON_RATINGS}), titles AS ({COLON_TITLES}), {PAIRS_OF_VALID}, {RANKED_TITLES}"
_TAB_JOB = f"WITH valid AS ({TAB_RATINGS}), titles AS ({PIPE_TITLES}), {PAIRS_OF_VALID}, {RANKED_TITLES}"

COLON_HISTORIES = f"WITH valid AS ({COLON_RATINGS}) {HISTORY_ENTRIES}"
COLON_SIMILARITIES = f"{_COLON_JOB} SELECT * FROM pair"
COLON_RANKING = (
    f"{_COLON_JOB} SELECT *, co_ratings >= 50 AS published FROM ranked WHERE rank <= 10"
)
COLON_SIMILAR_TITLES = f"{_COLON_JOB} SELECT * FROM published"
TAB_SIMILAR_TITLES = f"{_TAB_JOB} SELECT * FROM published"

LINE_OUTCOMES = f"""
SELECT file_format, file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM (SELECT 'colon' AS file_format, * FROM ({_COLON_LINES}) UNION ALL SELECT 'tab', * FROM ({_TAB_LINES}))
GROUP BY ALL
"""

# Two keys are within edit distance 1 if their prefixes and suffixes match around some position.
# DuckDB's levenshtein counts bytes rather than characters, so it is only used as a prefilter.
CATALOG_MATCHES = f"""
WITH own AS ({_match_keys_sql(PIPE_TITLES)}),
close_by AS MATERIALIZED (
    SELECT own.movie_id, c.movie_id AS matched_id, own.title_key AS x, c.title_key AS y
    FROM own JOIN ({_match_keys_sql(COLON_TITLES)}) c ON length(own.title_key) - length(c.title_key) IN (-1, 0, 1)
    WHERE if(abs(strlen(x) - strlen(y)) <= 2, levenshtein(x, y), 3) <= 2
),
matched AS (
    SELECT movie_id, matched_id, (x <> y)::INT AS edits
    FROM (SELECT *, unnest(range(length(x) + 1)) AS i FROM close_by)
    WHERE x[:i] = y[:i] AND (x[i + 2:] = y[i + 2:] OR x[i + 1:] = y[i + 2:] OR x[i + 2:] = y[i + 1:])
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edits, matched_id) = 1
)
SELECT movie_id, matched_id, edits FROM own LEFT JOIN matched USING (movie_id)
"""

POOLED_SIMILAR_TITLES = f"""
WITH matches AS (SELECT * FROM ({CATALOG_MATCHES}) WHERE matched_id IS NOT NULL),
valid AS (
    SELECT 'colon' || user_id AS user_id, {{source: 'colon', id: movie_id}} AS movie_id, rating
    FROM ({COLON_RATINGS})
    UNION ALL
    SELECT 'tab' || user_id,
           {{source: if(matched_id IS NULL, 'tab', 'colon'), id: coalesce(matched_id, movie_id)}}, rating
    FROM ({TAB_RATINGS}) LEFT JOIN matches USING (movie_id)
),
titles AS (
    SELECT {{source: 'colon', id: movie_id}} AS movie_id, title FROM ({COLON_TITLES})
    UNION ALL
    SELECT {{source: 'tab', id: movie_id}}, title FROM ({PIPE_TITLES})
),
{PAIRS_OF_VALID}, {RANKED_TITLES}
SELECT p.movie_a.source AS source_a, p.movie_a.id AS movie_a, p.movie_b.source AS source_b,
       p.movie_b.id AS movie_b, title_a, title_b, score, co_ratings, rank
FROM published p
"""

SOURCE_AGREEMENT = f"""
WITH colon_rating AS (SELECT * FROM ({COLON_RATINGS}) WHERE isfinite(rating)),
tab_rating AS (
    SELECT user_id, matched_id AS movie_id, rating, rated_at
    FROM ({TAB_RATINGS}) JOIN ({CATALOG_MATCHES}) USING (movie_id) WHERE isfinite(rating) AND matched_id IS NOT NULL
),
colon AS ({latest_ratings_sql("colon_rating")}),
tab AS ({latest_ratings_sql("tab_rating")})
SELECT movie_id AS movie_a, neighbour_id AS movie_b,
       round(c.raw_score, 4) AS colon_score, c.co_ratings AS colon_co_ratings,
       round(t.raw_score, 4) AS tab_score, t.co_ratings AS tab_co_ratings,
       (c.raw_score > 0.95) = (t.raw_score > 0.95) AS agree
FROM ({pair_sums_sql("colon")}) c JOIN ({pair_sums_sql("tab")}) t USING (movie_id, neighbour_id)
WHERE movie_id < neighbour_id AND c.co_ratings > 10 AND t.co_ratings > 10
"""
