"""DuckDB reference SQL for the graph queries."""

from reelkin.plans.inputs_sql import CURRENT, GENRES, NEIGHBOURS

# Each iteration keeps the rows that meet the degree thresholds. Recursion stops when no rows are dropped.
DENSE_CORE = f"""
WITH RECURSIVE {CURRENT},
pass AS (
    SELECT user_id, movie_id, rating, true AS dense, false AS settled FROM latest
    UNION ALL
    SELECT *, bool_and(dense) OVER () FROM (
        SELECT user_id, movie_id, rating,
               count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY movie_id) > 10 AS dense
        FROM pass WHERE pass.dense AND NOT settled
    )
)
SELECT user_id, movie_id, rating FROM pass WHERE settled
"""

MUTUAL_GROUPS = f"""
WITH RECURSIVE {NEIGHBOURS},
mutual AS MATERIALIZED (
    SELECT a.movie_id, a.neighbour_id
    FROM neighbour a JOIN neighbour b ON a.movie_id = b.neighbour_id AND a.neighbour_id = b.movie_id
),
reach AS (
    SELECT movie_id AS origin, movie_id FROM mutual
    UNION
    SELECT origin, neighbour_id FROM reach JOIN mutual USING (movie_id) WHERE neighbour_id > origin
)
SELECT movie_id, link_count, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT movie_id, min(origin) AS group_id FROM reach GROUP BY movie_id)
JOIN (SELECT movie_id, count(*)::INT AS link_count FROM mutual GROUP BY movie_id) USING (movie_id)
"""

PAGERANK = f"""
WITH RECURSIVE {NEIGHBOURS},
node AS MATERIALIZED (SELECT movie_id, 1 / count(*) OVER () AS base FROM neighbour WHERE rank = 1),
edge AS MATERIALIZED (SELECT *, score / sum(score) OVER (PARTITION BY movie_id) AS share FROM neighbour),
walk AS (
    SELECT 0 AS step, movie_id, base AS worth FROM node
    UNION ALL
    SELECT step + 1, movie_id, sum(worth) FROM (
        SELECT step, neighbour_id AS movie_id, 0.85 * share * worth AS worth FROM walk JOIN edge USING (movie_id)
        UNION ALL SELECT step, movie_id, 0.15 * base FROM walk JOIN node USING (movie_id)
    ) WHERE step < 20 GROUP BY ALL
)
SELECT movie_id, worth AS pagerank, (SELECT count(*) FROM edge WHERE neighbour_id = w.movie_id) AS listed_by
FROM walk w WHERE step = 20
"""

GENRE_CROSSOVERS = f"""
WITH RECURSIVE {NEIGHBOURS}, {GENRES},
origin AS MATERIALIZED (
    SELECT genre, movie_id, 1 / count(*) OVER (PARTITION BY genre) AS base
    FROM movie_genre SEMI JOIN neighbour USING (movie_id)
),
edge AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY movie_id) AS share FROM neighbour),
walk AS (
    SELECT 0 AS step, genre, movie_id, base AS worth FROM origin
    UNION ALL
    SELECT step + 1, genre, movie_id, sum(worth) FROM (
        SELECT step, genre, neighbour_id AS movie_id, 0.85 * share * worth AS worth
        FROM walk JOIN edge USING (movie_id)
        UNION ALL SELECT step, genre, movie_id, 0.15 * base FROM walk JOIN origin USING (genre, movie_id)
    ) WHERE step < 10 GROUP BY ALL
)
SELECT genre, movie_id, worth AS affinity,
       row_number() OVER (PARTITION BY genre ORDER BY round(worth, 12) DESC, movie_id)::INT AS rank
FROM walk ANTI JOIN movie_genre USING (genre, movie_id) WHERE step = 10 AND worth > 0 QUALIFY rank <= 10
"""

REACHABILITY = f"""
WITH RECURSIVE {NEIGHBOURS},
reached USING KEY (movie_id) AS (
    SELECT movie_id, 0 AS hops, movie_id AS start_id
    FROM (SELECT movie_id FROM latest GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 10)
    UNION ALL
    SELECT neighbour_id, min(hops) + 1, min(start_id) FROM reached JOIN neighbour USING (movie_id)
    WHERE neighbour_id NOT IN (SELECT movie_id FROM recurring.reached) GROUP BY neighbour_id
)
SELECT * FROM (SELECT DISTINCT movie_id FROM latest) LEFT JOIN reached USING (movie_id)
"""
