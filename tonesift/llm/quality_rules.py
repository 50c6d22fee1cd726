"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tonesift.llm.words import WORD_PATTERN, split_words

REPEAT_WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

# Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class Rule:
    """A threshold check on the metric ``measure``, or on its ratio to the metric ``per`` if one is given."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, metrics: Column) -> Column:
        """Return whether the rule is violated. Uses integer arithmetic, so exact boundary values and 0/0 pass."""
        denominator = metrics[self.per] if self.per else lit(1)

        def scaled_diff(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(10**6)
            return (
                metrics[self.measure] * ratio.denominator
                - denominator * ratio.numerator
            )

        too_low = (
            lit(False) if self.at_least is None else scaled_diff(self.at_least) < 0
        )
        too_high = lit(False) if self.at_most is None else scaled_diff(self.at_most) > 0
        return too_low | too_high


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.2),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    Rule("few_stop_words", "n_stop_words", per="n_fifties", at_least=1),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
)


def with_quality_metrics(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add per-document quality metrics, the ``failed_rules`` names, and ``kept``, which is true if no rule fails.

    The metrics are ``n_words``; ``n_fifties``, the word count divided by 50 and rounded down; ``word_chars``,
    code points in words; ``n_symbols``; ``n_capitals``, A-Z only; ``n_stop_words``, case-sensitive; ``n_lines``,
    non-blank lines; ``n_dup_lines``, those that duplicate an earlier line; and ``n_repeat_words``, words
    covered by a 5-gram that occurs more than once in the text.

    All metrics are 0 for null or empty text. Rows are evaluated independently, with no shuffle, so duplicate
    rows get the same result and other columns may have any type. The cost is O(n log n) for n words.
    """

    def apply_rules(metrics: Column) -> Column:
        failed = array_compact(
            array(*(when(rule.broken(metrics), rule.name) for rule in rules))
        )
        result_fields = {
            "failed_rules": failed.cast("array<string>"),
            "kept": size(failed) == 0,
        }
        return _struct({name: metrics[name] for name in metric_names} | result_fields)

    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metric_names = list(_quality_metrics(text, split_words(text), lines, stop_words))
    metrics_struct = _let(
        split_words(text),
        lambda words: _let(
            lines,
            lambda lines: _struct(_quality_metrics(text, words, lines, stop_words)),
        ),
    )
    # Predicates on generator output are not pushed down, so filtering on ``kept`` does not recompute the metrics.
    results = inline(transform(array(metrics_struct), apply_rules))
    return docs.drop(*metric_names, "failed_rules", "kept").select("*", results)


def _quality_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    metrics = {
        "n_words": size(words),
        "n_fifties": floor(size(words) / 50),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(sorted(stop_words)))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorts truncated hashes to find candidates, then compares only those exactly."""

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def unpack_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    all_starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashed = transform(
        all_starts, lambda start: shiftleft(xxhash64(*ngram_at(start)), 31) + start
    )
    candidates = _filter_duplicate_keys(hashed, lambda entry: shiftright(entry, 31))
    duplicates = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda entry: entry["window"]
    )
    return _let(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. ``key`` must be their leading sort key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        def matches_neighbour(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(ordered, i - 1))) | (
                key(entry) == key(get(ordered, i + 1))
            )

        return F.filter(ordered, matches_neighbour)

    return _let(sort_array(entries), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), body)[0]


def _struct(fields: dict[str, Column]) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))
