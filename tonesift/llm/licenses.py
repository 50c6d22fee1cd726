"""Detect licenses by streaming texts through a suffix automaton of templates and chaining the long matches."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    lit,
    sort_array,
    transform,
    zeroifnull,
)

from tonesift.llm.batches import map_text_slices
from tonesift.llm.frames import unwrap_rows, wrap_rows
from tonesift.llm.license_templates import TEMPLATES, Template
from tonesift.llm.suffix_automaton import SuffixAutomaton

# Bounds the automaton, which is sent to every worker and has at most two states per template word.
MAX_TEMPLATE_WORDS = 500_000

# A word is a run of ASCII letters, digits and non-ASCII bytes.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["template", "covered", "first_word", "last_word"], pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class _Span(NamedTuple):
    template: int
    covered: int
    first_word: int
    last_word: int


class _MatchChain(NamedTuple):
    covered: int
    start: int
    stop: int
    template_stop: int


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
) -> DataFrame:
    """Add ``n_words``, the ``spans`` that match a template, their sorted ``licenses``, and the highest ``coverage``.

    Matching ignores ASCII case and punctuation. Matches of at least ``min_match`` words are chained if they are
    in order and at most ``max_gap`` words apart in both the text and the template. Every verbatim match is
    reported. Because notices resemble each other, a fuzzy match is suppressed by an overlapping one that covers more.

    A null or empty text has no words, no spans and coverage 0. Each row is scanned independently and in full,
    without a shuffle, so duplicate rows get the same result and other columns are unrestricted.
    """
    template_words = [_words(template.text.encode()) for template in templates]
    template_lengths = [len(words) for words in template_words]
    if (
        not template_lengths
        or min(min_match, *template_lengths) < 1
        or sum(template_lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"matches and templates need a word each, and all templates at most {MAX_TEMPLATE_WORDS}"
        )
    automaton = SuffixAutomaton(template_words, min(min_match, *template_lengths))
    min_covered = [
        template.min_coverage * length
        for template, length in zip(templates, template_lengths)
    ]

    def scan_text(text: bytes) -> tuple:
        words = _words(text)
        spans = [
            _Span(template_id, chain.covered, chain.start, chain.stop - 1)
            for template_id, matches in automaton.matches(words).items()
            for chain in _covering_chains(
                matches,
                template_lengths[template_id],
                min_covered[template_id],
                max_gap,
            )
        ]
        return len(words), _suppress_overlapping_spans(spans, template_lengths)

    def annotate_span(span: Column) -> Column:
        label = lit([template.label for template in templates])[span["template"]]
        return span.withField("label", label).withField(
            "coverage", span["covered"] / lit(template_lengths)[span["template"]]
        )

    rows = wrap_rows(
        docs,
        scan=map_text_slices(
            docs.sparkSession,
            "text",
            lambda texts: list(map(scan_text, texts)),
            _SCAN_RESULT_TYPE,
        ),
    )
    rows = rows.withColumn("spans", transform("scan.spans", annotate_span))
    return unwrap_rows(
        rows,
        n_words=col("scan.n_words"),
        spans=col("spans"),
        licenses=sort_array(array_distinct("spans.label")),
        coverage=zeroifnull(array_max("spans.coverage")),
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _covering_chains(
    matches: list[tuple[int, int, int]],
    template_length: int,
    min_covered: float,
    max_gap: int,
) -> Iterator[_MatchChain]:
    """Return the highest-coverage match chain for each start in the text, if it covers ``min_covered`` words or more."""
    best_by_start, active_chains = {}, []
    for start, template_start, length in matches:
        chain = _MatchChain(length, start, start + length, template_start + length)
        active_chains = [
            previous for previous in active_chains if previous.stop + max_gap >= start
        ]
        for previous in (
            active_chains if max(length, min_covered) < template_length else ()
        ):
            gain = min(
                length,
                chain.stop - previous.stop,
                chain.template_stop - previous.template_stop,
            )
            if gain > 0 and template_start <= previous.template_stop + max_gap:
                chain = max(
                    chain,
                    chain._replace(
                        covered=previous.covered + gain, start=previous.start
                    ),
                )
        active_chains.append(chain)
        best_by_start[chain.start] = max(chain, best_by_start.get(chain.start, chain))
    return (chain for chain in best_by_start.values() if chain.covered >= min_covered)


def _suppress_overlapping_spans(
    spans: list[_Span], template_lengths: Sequence[int]
) -> list[_Span]:
    """Drop non-verbatim spans that lie mostly within a higher-scoring span. Only overlapping spans are compared."""

    def score_span(span: _Span) -> tuple[int, int]:
        return span.covered, -template_lengths[span.template]

    def is_verbatim(span: _Span) -> bool:
        return (
            span.covered
            == template_lengths[span.template]
            > span.last_word - span.first_word
        )

    suppressed, overlapping = set(), []
    for span in sorted(spans, key=lambda span: span.first_word):
        overlapping = [
            other for other in overlapping if other.last_word >= span.first_word
        ]
        for other in overlapping:
            worse, better = sorted((span, other), key=score_span)
            overlap = min(span.last_word, other.last_word) - span.first_word
            if (
                score_span(better) > score_span(worse)
                and 2 * overlap > worse.last_word - worse.first_word
            ):
                suppressed.add(worse)
        overlapping.append(span)
    return [span for span in spans if is_verbatim(span) or span not in suppressed]
