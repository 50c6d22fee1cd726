import re

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_docs_df,
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tonesift.llm import queries
from tonesift.llm.license_templates import NOTICES
from tonesift.llm.licenses import with_licenses
from tonesift.llm.suffix_automaton import SuffixAutomaton

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@settings(deadline=None, max_examples=300)
@given(
    templates=st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=4),
    text=st.text("abcd", max_size=25),
    min_match=st.integers(1, 3),
)
def test_suffix_automaton_finds_all_maximal_matches(templates, text, min_match):
    expected = {}
    for template_id, template in enumerate(templates):
        for start in range(len(text)):
            for offset in range(len(template)):
                length = max(
                    n
                    for n in range(len(template) - offset + 1)
                    if text.startswith(template[offset : offset + n], start)
                )
                if length >= min_match and not (
                    start and offset and text[start - 1] == template[offset - 1]
                ):
                    expected.setdefault(template_id, []).append((start, offset, length))
    assert SuffixAutomaton(templates, min_match).matches(text) == expected


def test_base_phrase_detection_matches_brute_force_search(spark, corpus_dir, tmp_path):
    texts = [doc["text"] for doc in read_parquet_rows(corpus_dir, "documents")] + [
        "CC-BY-NC cc_by_nc cc by cc by nc, UNDER\nthe (MIT) licenSe",
        "under the under the mit licenses; cc by ncé; cc\u00a0by nc; apache license version 20",
        f"{NOTICES[1].text} {NOTICES[1].text}",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for n in (3, 4)
            for start in range(len(words) - n + 1)
        )
        matches = {
            start: LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    rows = queries.license_scan(spark, str(tmp_path)).collect()
    assert_same_rows([tuple(row[:6]) for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )


def test_matches_chain_across_small_edits_but_not_reordering_or_large_gaps(spark):
    mit = NOTICES[0].text
    split_index = mit.index("distribute")
    reworded = mit.replace("obtaining", "who gets").replace("merge, publish,", "")
    texts = [
        f"{generate_prose(0, 10)} {reworded} {generate_prose(1, 10)}",
        mit[split_index:] + mit[:split_index],
        f"{mit[:split_index]} {generate_prose(0, 30)} {mit[split_index:]}",
    ]
    edited, reordered, gapped = (
        with_licenses(create_docs_df(spark, texts)).orderBy("doc_id").collect()
    )
    (span,) = edited.spans
    assert (span.label, span.first_word, span.last_word) == (
        "mit",
        10,
        edited.n_words - 11,
    )
    assert edited.coverage == 1 - 3 / len(re.findall(r"\w+", mit))
    assert reordered.licenses == gapped.licenses == []


def test_each_notice_gets_only_its_own_label(spark):
    rows = (
        with_licenses(create_docs_df(spark, [notice.text for notice in NOTICES]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.coverage) for row in rows] == [
        ([notice.label], 1) for notice in NOTICES
    ]


def test_returns_one_span_per_edited_notice_in_large_document(spark):
    reworded = NOTICES[0].text.replace("obtaining", "who gets")
    (row,) = (
        with_licenses(
            create_docs_df(spark, [f"{reworded} {generate_prose(0, 20)} " * 5000])
        )
        .drop("text")
        .collect()
    )
    assert [span.first_word for span in row.spans] == list(
        range(0, row.n_words, row.n_words // 5000)
    )
    assert row.licenses == ["mit"]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "All rights reserved.")] * 2 + [(None, None)])
    )
    rows = (
        with_licenses(docs)
        .select("doc_id", "n_words", "licenses", "coverage", "scan")
        .collect()
    )
    assert rows == [(1, 3, ["all-rights-reserved"], 1, "mine")] * 2 + [
        (None, 0, [], 0, "mine")
    ]
