"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

from feedmill.llm.stop_words import STOP_WORDS

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, row_number() OVER () AS row_no, body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), phrases AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS start, unnest(words[1:-3]) AS a,
        unnest(words[2:-2]) AS b, unnest(words[3:]) AS c
    FROM parts WHERE len(words) >= 3
), repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY row_no, a, b, c) > 1), range(3) r(step)
    GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '!')) AS n_exclamations,
        len([w FOR w IN words IF lower(w) IN {list(STOP_WORDS)}]) AS n_stop_words,
        len(lines) AS n_lines,
        len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS n_bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipses
    FROM parts LEFT JOIN repeats USING (row_no)
), verdicts AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'length', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(2 * n_exclamations > n_words, 'exclamations', NULL),
        if(50 * n_stop_words < n_words, 'stop_words', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
        if(2 * n_dup_lines > n_lines, 'duplicate_lines', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * n_ellipses > 3 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM verdicts
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (
        SELECT doc_id, row_no, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
        FROM (
            SELECT doc_id, row_number() OVER () AS row_no,
                string_split(coalesce(text, ''), chr(10)) AS parts
            FROM documents
        )
    )
), repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM lines WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS is_dropped
    FROM lines LEFT JOIN repeated USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id, row_no
"""
