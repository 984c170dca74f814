"""DuckDB equivalents of the corpus queries expressible in SQL. They read from views named after the input tables."""

from ratelane.llm.queries import NEIGHBOURS, QUERY_EVERY, STEPS_PER_UNIT, URL_RULES
from ratelane.llm.substring_dedup import MIN_WORDS
from ratelane.llm.url_filter import UPPER_CASE

REPEATED_PASSAGES = rf"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
runs AS (
    SELECT *, string_agg(word, ' ') OVER run AS passage, count(*) OVER run AS length FROM placed
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {MIN_WORDS - 1} FOLLOWING)),
judged AS (SELECT *, length = {MIN_WORDS} AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM runs),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS {MIN_WORDS - 1} PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^?#]*)', 1) AS rest,
           translate(split_part(rest, '/', 1), '{UPPER_CASE}', '{UPPER_CASE.lower()}') AS host,
           rest[length(host) + 1:] AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAREST_EMBEDDINGS = f"""
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x FROM embeddings),
steps AS (
    SELECT vec_id, place, floor({STEPS_PER_UNIT} * x) AS step FROM components
    QUALIFY bool_and(isfinite(x) IS true) OVER (PARTITION BY vec_id)),
scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, sum(asking.step * other.step)::BIGINT AS score
    FROM steps asking JOIN steps other USING (place)
    WHERE asking.vec_id % {QUERY_EVERY} = 0 AND asking.vec_id != other.vec_id GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= {NEIGHBOURS}
"""
