"""DuckDB SQL reference implementations of selected corpus queries, written for clarity rather than scale."""

import string

from buysignal.llm.queries import SITE_RULES
from buysignal.llm.url_filter import BLOCKED_HOST_KEYWORDS


def _lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _words_sql(pattern: str) -> str:
    return f"""regexp_extract_all({_lower_sql("coalesce(text, '')")}, '{pattern}')"""


_WHITESPACE_WORDS_SQL = _words_sql(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS_SQL = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict, priority) AS (VALUES {", ".join(map(str, SITE_RULES))}),
keywords AS (SELECT unnest({BLOCKED_HOST_KEYWORDS}) AS word),
parts AS (
    SELECT page_id, {_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
fitted AS (
    SELECT *,
           (SELECT arg_max({{'rule': rule_host || rule_path, 'verdict': verdict}}, length(rule_host || rule_path))
            FROM rules
            WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS site,
           (SELECT max((length(word), word))[2] FROM keywords
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS word
    FROM parts
)
SELECT page_id, host, path, site.rule AS rule,
       coalesce(site.verdict, CASE WHEN word IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN site IS NULL THEN '*^' || word || '^*' END AS keyword_rule
FROM fitted"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place
          FROM passages JOIN windows USING (size, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents) WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""


def _assignment_sql(number: int) -> str:
    return f"""
assigned{number} AS MATERIALIZED (
    SELECT vec_id, part, unnest(min({{'distance': distance, 'entry': entry}}))
    FROM (SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
          FROM cells JOIN books{number} USING (part, place) GROUP BY ALL)
    GROUP BY vec_id, part
)"""


def _refinement_sql(number: int) -> str:
    return f"""{_assignment_sql(number)},
books{number + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(floor(sum(x) / nullif(count(x), 0))::BIGINT, centre) AS centre
    FROM books{number} LEFT JOIN (FROM assigned{number} JOIN cells USING (vec_id, part)) USING (part, entry, place)
    GROUP BY part, entry, place, centre
)"""


EMBEDDING_CODES_SQL = f"""
WITH kept AS (
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
cells AS MATERIALIZED (
    SELECT vec_id, 4 * place // len(embedding) AS part, place, floor(1024 * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM kept)
),
books0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre FROM cells QUALIFY entry < 256
),{",".join(map(_refinement_sql, range(4)))},{_assignment_sql(4)},
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned4 GROUP BY vec_id
)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM books4) AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)"""
