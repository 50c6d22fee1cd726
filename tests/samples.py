"""Small sample tables covering edge cases. All text, including the corrupted bytes, is synthetic test data."""

import json
import math
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TOPIC = "incoming-order"
NAN, INF = math.nan, math.inf

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_BYTES = pa.binary()
_INT = pa.int32()
_LONG = pa.int64()
_VECTOR = pa.list_(pa.float32())
COLUMNS = {
    "review_files": dict(file_path=_TEXT, modified_at=_TIME, file_bytes=_BYTES),
    "forum_threads": dict(thread_id=_LONG, base_url=_TEXT, num_pages=_INT, board=_TEXT),
    "forum_pages": dict(
        page_id=_LONG, url=_TEXT, fetched_at=_TIME, http_status=_INT, html=_TEXT
    ),
    "topic_messages": dict(
        msg_offset=_LONG,
        msg_partition=_INT,
        topic=_TEXT,
        msg_key=_BYTES,
        msg_value=_BYTES,
        msg_time=_TIME,
        msg_time_type=_INT,
    ),
    "raw_logits": dict(
        request_id=_LONG,
        msg_partition=_INT,
        msg_offset=_LONG,
        answered_at=_TIME,
        logits=pa.list_(pa.float64()),
    ),
    "subword_vocab": dict(token_id=_LONG, piece=_TEXT),
    "subword_merges": dict(merge_rank=_LONG, left_piece=_TEXT, right_piece=_TEXT),
    "model_embeddings": dict(token_id=_LONG, model_name=_TEXT, embedding=_VECTOR),
    "model_heads": dict(
        model_name=_TEXT,
        live_from=_TIME,
        dense_weights=pa.list_(_VECTOR),
        dense_bias=_VECTOR,
        out_weights=pa.list_(_VECTOR),
        out_bias=_VECTOR,
    ),
    "documents": dict(doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
    "conversations": dict(conv_id=_LONG, turn=_LONG, role=_TEXT, text=_TEXT),
}


def table(name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in COLUMNS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on Monday, 2024-03-04."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(**offset)


def make_payload(comment: str | None) -> bytes:
    return json.dumps({"comment": comment}, ensure_ascii=False).encode()


def make_record(
    offset: int,
    value: str | bytes | None,
    key: bytes | None = b"t/1",
    partition=0,
    topic=TOPIC,
    **when,
):
    """Build a topic record, wrapping a string ``value`` in a valid JSON payload."""
    return (
        offset,
        partition,
        topic,
        key,
        make_payload(value) if isinstance(value, str) else value,
        timestamp_at(**when),
        0,
    )


def comment_div(content: str) -> str:
    return f'<div itemprop="text">{content}</div>'


def make_post_html(
    post_id, content: str, quotes=None, when: str = "2024-03-04T07:00:00+07:00"
) -> str:
    quote = (
        ""
        if quotes is None
        else f'<blockquote data-quote="{quotes}">an said: old</blockquote>'
    )
    body = f'<time datetime="{when}"></time>{comment_div(quote + content)}'
    return f'<article data-post="{post_id}" data-author="an">{body}</article>'


def _build_release() -> dict[str, list[tuple]]:
    """Build three tiny models with sparse token ids, and BPE merges that a naive tokenizer would misapply."""
    merges = [
        ("aa", "a"),
        ("o", "o"),
        ("a", "a"),
        ("g", "oo"),
        ("goo", "d</w>"),
        ("b", "a"),
        ("ba", "d</w>"),
    ]
    merges += [("ü", "b"), ("x", "y</w>")]
    pieces = [
        "<unk>",
        "</s>",
        "<pad>",
        "<s>",
        "good</w>",
        "bad</w>",
        "aa",
        "aaa",
        "oo",
        "goo",
        "ba",
        "üb",
    ]
    pieces += [letter + suffix for letter in "abdegnotxyđố" for suffix in ("", "</w>")]
    token_ids = [5_000_000_000 - 7 * i for i in range(len(pieces))]
    rng = np.random.default_rng(1)
    embeddings = []
    heads = []
    for name, live_from in [
        ("v2", timestamp_at(days=9)),
        ("v1", timestamp_at(hours=1)),
        ("v3", timestamp_at(days=15)),
    ]:
        vectors = rng.normal(0, 0.5, (len(pieces), 3))
        vectors[4, 0], vectors[5, 0] = 6, -6
        embeddings += [
            (token_id, name, vector.tolist())
            for token_id, vector in zip(token_ids, vectors)
        ]
        dense = [[1, 0.1, 0], *rng.normal(0, 1, (3, 3)).tolist()]
        heads.append(
            (
                name,
                live_from,
                dense,
                [0, 0.1, 0, -0.1],
                [[-2, 0.3, 0, 0.2], [2, 0, 0.3, 0]],
                [0.2, 0],
            )
        )
    return {
        "subword_vocab": list(zip(token_ids, pieces)),
        "subword_merges": [(10 * rank, *pair) for rank, pair in enumerate(merges)][
            ::-1
        ],
        "model_embeddings": embeddings,
        "model_heads": heads,
    }


RELEASE = _build_release()

TEXTS = [
    "good",
    "good",
    "bad",
    "good bad good",
    "Đồ_uống 25k! tốt 😍 qua\u0301",
    "aaaaab aaa über xy",
    " \u00a0\u3000",
    "123",
    "1 2",
    "null",
    "comment",
    ' "good", \\bad\\ ',
    "good\r\nbad\rgo\nod\x1fbad\x85good",
    "<s> </w> <unk>",
    "good " * 254,
    "good " * 254 + "bad",
    "bad " * 252 + "toe good good good bad " * 3,
]

PAYLOADS = [
    None,
    b"",
    b"  ",
    b"good as typed",
    b"10 abc",
    b"true story",
    b"123",
    b"01",
    b"1,2",
    b"1]",
    b'"good"',
    b"null",
    b"NaN",
    b"-NaN",
    b"-Infinity",
    b"+Infinity",
    b"[1, NaN]",
    b'[{"comment": "good"}]',
    b"{}",
    b'{"comment": ""}',
    b'{"comment": " "}',
    b'{"comment": null}',
    b'{"comment": 5}',
    b'{"comment": "5"}',
    b'{"comment": NaN}',
    b'{"comment": ["good"]}',
    b'{"Comment": "good"}',
    b'{"data": {"comment": "good"}}',
    b'{"comment": "bad", "comment": "good"}',
    b'{"comment": "good", "comment": 0}',
    b'{"comment": {"a": 1, "a": 2}, "comment": "good"}',
    b'{"comment": "good NaN", "score": NaN}',
    b'{"comm\\u0065nt": "t\\u1ed1t \\ud83d\\ude0d \\" \\\\"}',
    b' {\n "comment" : "good" }\n',
    b'{"comment": "good"} and more',
    b'{"comment": "good"}{"comment": "bad"}',
    b'{"comment": "good",}',
    b'{"comment": "good',
    b'{"comment": "raw\nbreak"}',
    b'{"comment": "bad \\x escape"}',
    b"{'comment': 'good'}",
    b'\xef\xbb\xbf{"comment": "good"}',
    b'{"comment": "good\xff"}',
    b"cut \xe1\xbb",
]

MARKUP = [
    comment_div(" xin <b>chào</b><br>bạn "),
    "<div>not a comment</div>",
    f"<blockquote><section>{comment_div('quoted')}</section></blockquote>",
    comment_div("<blockquote>old</blockquote>new"),
    comment_div("<blockquote>An said: old</blockquote>new"),
    comment_div("Said unsaid đsaid said_ 2said 𝐀said"),
    comment_div("😍said"),
    comment_div("a" + comment_div("b") + "c"),
    comment_div("a &amp;amp; b<!-- said -->c&nbsp;&#7889; 1 < 2"),
    comment_div(""),
    comment_div("123"),
    comment_div("😍" * 250) + comment_div("x" * 251),
    "<DIV class=old ITEMPROP='text'>upper</DIV><div itemprop=text>bare</div><div itemprop='Text'>no</div>",
    f"<script>'{comment_div('in a script')}'</script><!-- {comment_div('in a comment')} -->",
    comment_div("a<style>p{}</style>b<script>x<y</script>c"),
    comment_div("<p>one<p><i>two</span> three") + "outside",
    '<div itemprop="text"/>after<img><p/>' + comment_div("a</br>b"),
    f"<b>{comment_div('closed</b> early')}",
    '<div itemprop="text"><a title="a > b">cut off',
]

_FILES = [
    f"r/{split}/{folder}" for split in ("train", "test") for folder in ("neg", "pos")
]
_PAGE = "t/1/page-1"

EDGE_CASE_TABLES = {
    "review_files": [
        *(
            (f"{folder}/{n}.txt", timestamp_at(), f"{text}\n".encode())
            for folder in _FILES[1:]
            for n, text in enumerate(TEXTS)
        ),
        ("r/train/neg/1.txt", timestamp_at(days=-4000), b"bad bad"),
        ("r/train/neg/.hidden.txt", timestamp_at(), b"\xef\xbb\xbf bad\r\n"),
        (
            "r/train/neg/_2 (1) 100%+#.txt",
            timestamp_at(),
            b"\xc2\xa0bad \xff\xe1\xbb \x1c",
        ),
        ("r/train/neg/empty.txt", timestamp_at(), b""),
        ("pos/top.txt", timestamp_at(), b"good"),
        ("other/neg/only-digits.txt", timestamp_at(), b"42"),
        *(
            (path, timestamp_at(), b"skipped")
            for path in ("loose.txt", "r/pos/a.TXT", "r/pos/a.txt.bak", "r/Pos/a.txt")
        ),
        ("r/train/pos/old/1.txt", timestamp_at(), b"skipped"),
    ],
    "forum_threads": [
        (1, "t/1", 3, "food"),
        (2, "t/1", 1, "cafes"),
        (3, "t/1/", 1, "food"),
        (4, "t/odd", len(MARKUP), None),
        (5, "t/none", None, None),
        (6, "t/none", 0, "food"),
        (7, "t/none", -2, "food"),
        (8, "t/failing", 4, "food"),
    ],
    "forum_pages": [
        (
            10,
            _PAGE,
            timestamp_at(hours=1),
            200,
            make_post_html(1, "good")
            + make_post_html(2, "bad")
            + make_post_html(3, "bad"),
        ),
        (
            12,
            _PAGE,
            timestamp_at(hours=2),
            200,
            make_post_html(1, "good")
            + make_post_html(2, "good edited")
            + make_post_html(2, "again"),
        ),
        (
            12,
            _PAGE,
            timestamp_at(hours=2),
            200,
            make_post_html(1, "good")
            + make_post_html(2, "good edited")
            + make_post_html(2, "again"),
        ),
        (11, _PAGE, timestamp_at(hours=2), 200, "<p>no comments for a while"),
        (13, _PAGE, timestamp_at(minutes=1), 200, make_post_html(1, "first")),
        (
            14,
            "t/1/page-2",
            timestamp_at(),
            200,
            "".join(make_post_html(n, "reply", quotes=n - 1) for n in range(4, 40)),
        ),
        (
            15,
            "t/unlisted/page-1",
            timestamp_at(),
            200,
            make_post_html(50, "x", quotes=51)
            + make_post_html(51, "x", quotes=50)
            + make_post_html(52, "x", 52),
        ),
        (
            16,
            "t/1/page-01",
            timestamp_at(),
            200,
            make_post_html(2**62, "x", quotes=999, when="2024-03-04T00:30Z")
            + make_post_html(2**63, "x"),
        ),
        (
            17,
            "t/2",
            timestamp_at(),
            200,
            make_post_html("abc", "x")
            + make_post_html("6.0", "x")
            + make_post_html(61, "x", quotes="?", when="yesterday"),
        ),
        (
            18,
            "t/3",
            timestamp_at(),
            200,
            f"<article data-post=70></article><blockquote>{make_post_html(71, 'x', when='2024-03-04')}",
        ),
        (20, "t/failing/page-1", timestamp_at(), 200, comment_div("was good")),
        (
            21,
            "t/failing/page-1",
            timestamp_at(days=1),
            500,
            comment_div("bad error page"),
        ),
        (22, "t/failing/page-2", timestamp_at(), None, None),
        (23, "t/failing/page-3", timestamp_at(), 200, ""),
        *(
            (100 + n, f"t/odd/page-{n}", timestamp_at(), 200, html)
            for n, html in enumerate(MARKUP, start=1)
        ),
    ],
    "topic_messages": [
        *(make_record(n, value, hours=9 * n) for n, value in enumerate(PAYLOADS)),
        *(
            make_record(2**33 + 3 * n, text, b"t/odd", partition=1, minutes=30 * n)
            for n, text in enumerate(TEXTS)
        ),
        *(make_record(n, "bad", b"wave", partition=2, minutes=3 * n) for n in range(9)),
        *(
            make_record(9 + n, "good", b"wave", partition=2, minutes=30 + 10 * n)
            for n in range(4)
        ),
        *[make_record(20, "good", b"wave", partition=2, minutes=90, milliseconds=1)]
        * 3,
        make_record(100_000, "good", None, partition=2, days=2),
        make_record(100_001, "good", None, partition=2, days=2),
        make_record(100_002, "good", b"", partition=2, days=2),
        make_record(100_003, "bad", b"\xff", partition=2, days=2, minutes=-1),
        make_record(100_004, "bad", b"t/none", partition=2, days=9),
        make_record(100_005, "bad", partition=2, days=8, milliseconds=-1),
        make_record(0, None, None, partition=3, days=30),
        make_record(1, b"", None, partition=3, days=30),
        make_record(3, "other topic", topic="smoke-test"),
    ],
    "raw_logits": [
        (1, 2, 0, timestamp_at(minutes=10), [0.0, -0.85]),
        (1, 2, 0, timestamp_at(minutes=10), [0.0, -0.85]),
        (2, 2, 0, timestamp_at(minutes=10), [0.0, -0.84]),
        (3, 2, 1, timestamp_at(minutes=2), [1000.0, 1000.0]),
        (4, 2, 2, timestamp_at(minutes=5, microseconds=-1), [NAN, 0.0]),
        (5, 2, 3, timestamp_at(minutes=19, microseconds=1), [0.0, INF]),
        (6, 2, 4, timestamp_at(minutes=12, microseconds=-1), [-INF, -INF]),
        (7, 2, 5, timestamp_at(minutes=15), [-INF, 0.0]),
        (8, 2, 6, timestamp_at(minutes=18), [1e308, -1e308]),
        (9, 2, 7, timestamp_at(minutes=21), None),
        (10, 2, 8, timestamp_at(minutes=24), [0.0, None]),
        (11, 0, 0, timestamp_at(), [300.0, -300.0]),
        (12, 9, 9, timestamp_at(), []),
        (13, 9, 9, timestamp_at(), [1.0, 2.0, 3.0]),
    ],
    "documents": [
        (1, "Ça coûte 5€, Œuvre über niño", "fr", "web"),
        (2, "Ça coûte 5€, Straße über niño", "de", "web"),
        (3, "¿Ça coûte? über niño", "es", None),
        (4, "coûte über", "FR", "web"),
        (5, "coûte über", None, "web"),
        (6, None, "fr", "web"),
        (7, "", "en", "web"),
        *((10 + n, text, "en", "book") for n, text in enumerate(TEXTS)),
    ],
    "pages": [
        (
            1,
            "u",
            '<div class="ad">Buy 2 now</div><div class="ad">the best</div><div class="ad">theory</div>',
        ),
        (
            2,
            "u",
            f'<div class="ad">{"x" * 54}</div><div class="ad big">no</div><div class="ad">{"y" * 53}</div>',
        ),
        (
            3,
            None,
            '<blockquote><div class="ad">quoted</div></blockquote><div class=ad></div>',
        ),
        (4, "v", None),
    ],
    # Synthetic chat turns.
    "conversations": [
        (1, 1, "user", text) for text in (*TEXTS, "", None, "\x00\x7f\u2028")
    ],
}
