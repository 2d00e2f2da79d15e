"""Simple DuckDB SQL reference implementations for testing the exact parts of the corpus queries."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWERED_DOCUMENTS = (
    f"(SELECT doc_id, {_LOWERED.format('text')} AS text FROM documents)"
)

_NUMBERED_WORDS = f"""
SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words[:-2], words[2:])])
           END AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM {_LOWERED_DOCUMENTS})
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
"""

EXACT_NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

URL_RULE_MATCHES = f"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parts AS (
    SELECT page_id,
           {_LOWERED.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""

QUALITY_COUNTS = rf"""
WITH windows AS (
    SELECT doc_id, place, [word, lead(word) OVER running, lead(word, 2) OVER running] AS run
    FROM ({_NUMBERED_WORDS})
    WINDOW running AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place + 2 <= n_words
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id
), pieces AS (
    SELECT doc_id, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM pieces LEFT JOIN repeated USING (doc_id)
"""

BASE_LICENSE_PLACES = rf"""
WITH phrases(phrase, label) AS (
    VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')
), split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM {_LOWERED_DOCUMENTS}
), runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead || ' ' AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), places AS (
    SELECT doc_id, place, label FROM runs JOIN phrases ON starts_with(run, phrase || ' ')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

# Assuming the wrong set of capped sources underestimates the words per unit of weight, so take the maximum level.
SOURCE_TARGETS = f"""
WITH sizes AS (
    SELECT doc_id, source, len({_WORDS}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes
    GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER not_full - 2 * sum(source_size) OVER ()) / sum(weight) OVER not_full AS level
    FROM sources
    WINDOW not_full AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

WORDS_OUTSIDE_REPEATED_PASSAGES = f"""
WITH words AS ({_NUMBERED_WORDS}), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY place + 12 <= n_words
), covered AS (
    SELECT DISTINCT doc_id, place + step AS place, true AS removed
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)), range(13) steps(step)
)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, {_LOWERED.format("text")} AS text
    FROM documents
), uses AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, lang_n, count(doc_id) AS n
    FROM groups JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
           1 + 1000000000 * (lang_n + 5) // sum(lang_n + 5) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""
