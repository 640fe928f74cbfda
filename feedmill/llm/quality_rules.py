"""Heuristic quality filtering: a table of thresholds compiled into one Spark projection.

Rules use only built-in expressions on each row's text, so they need no shuffle or Python UDFs.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.frames import let, text_or_empty
from feedmill.llm.stop_words import STOP_WORDS

_WORD = r"[^\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """A rule that passes if `count`, divided by `per` if set, is within the inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("length", "n_words", least=50),
    Rule("word_length", "word_chars", "n_words", least=3, most=10),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("exclamations", "n_exclamations", "n_words", most=0.5),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.5),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts below, `failed_rules` (rule names) and `kept` (true if all rules pass).

    Words are delimited by ASCII whitespace. Lines with no words are ignored.

    - `n_words`, `word_chars`: words and their total length in code points
    - `n_symbols`, `n_exclamations`: occurrences of the characters `#*$%&|<>` and of `!`
    - `n_stop_words`: words found in `stop_words` after lowercasing
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text
    - `n_lines`, `n_dup_lines`: lines, and lines that duplicate an earlier one
    - `n_bullet_lines`, `n_ellipsis_lines`: lines that start with a bullet or end with an ellipsis

    All counts are 0 for null or empty text, and a 0/0 ratio never fails a rule. Each row is
    evaluated independently, including duplicates. The cost is O(n log n) for a text of n words.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = [F.when(_violates_rule(rule, counts), rule.name) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    # Using a generator blocks filter pushdown into the counts, so they are computed only once.
    results = F.inline(
        F.array(let(_text_counts(text_or_empty(), stop_words), evaluate_rules))
    )
    return docs.drop(*docs.select(results).columns).select("*", results)


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = (
        F.try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦▪]"),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _repeated_words(words: Column) -> Column:
    """Count words covered by duplicate trigrams, found by sorting and comparing neighbours."""

    def build_trigram(first_word: Column, start: Column) -> Column:
        phrase = F.concat_ws(" ", first_word, words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_trigram = F.get(trigrams, index - 1)
            next_trigram = F.get(trigrams, index + 1)
            return (trigram.phrase == prev_trigram.phrase) | (
                trigram.phrase == next_trigram.phrase
            )

        starts = F.filter(trigrams, is_duplicate).start
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        F.sort_array(F.transform(first_words, build_trigram)), count_covered_words
    )
