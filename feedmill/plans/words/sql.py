"""DuckDB SQL reference queries for the text processing jobs."""

from feedmill.plans.sql_terms import LINE

_TOKENS = f"string_split(replace({LINE}, '.', ''), ' ')"

WORD_COUNT = f"""
    SELECT count(*) AS occurrences, word
    FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines)
    GROUP BY word ORDER BY occurrences, word"""

WORD_PAIR_COUNTS = f"""
    SELECT first_word, second_word, count(*) AS occurrences,
        count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS follow_share
    FROM (
        SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word
        FROM (SELECT list_filter({_TOKENS}, lambda piece: piece <> '') AS words FROM text_lines))
    WHERE second_word IS NOT NULL
    GROUP BY first_word, second_word"""

SENTENCES = f"""
    SELECT *, length(sentence)::INT AS char_count
    FROM (
        SELECT line_no, generate_subscripts(kept, 1)::INT AS sentence_no, unnest(kept) AS sentence
        FROM (
            SELECT line_no,
                [trim(p, ' ') FOR p IN string_split({LINE}, '.') IF trim(p, ' ') <> ''] AS kept
            FROM text_lines))"""
