"""Brute-force reference implementations, independent of the library and its parsers."""

import html
import json
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq

TONE_MARKS = ["", "\u0300", "\u0301", "\u0309", "\u0303", "\u0323"]
LETTERS = {"đ"} | {
    unicodedata.normalize("NFC", vowel + tone)
    for vowel in "aăâeêioôơuưy"
    for tone in TONE_MARKS
}


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def clean(text: str) -> str:
    return "".join(
        char
        for char in text
        if char.isspace() or char in LETTERS or char.isascii() and char.isalpha()
    )


def reviews(data_dir: str) -> list[dict]:
    rows = []
    for file in read(data_dir, "review_files"):
        *_, split, folder, name = [None, None, *file["file_path"].split("/")]
        if name.endswith(".txt") and folder in ("neg", "pos"):
            comment = (
                file["file_bytes"]
                .decode(errors="replace")
                .replace("\r\n", "\n")
                .replace("\r", "\n")
                .strip()
            )
            rows.append(
                file
                | dict(
                    split=split,
                    label=int(folder == "pos"),
                    comment=comment,
                    cleaned=clean(comment),
                )
            )
    return rows


def parse_payload(value: str | None) -> tuple[str, str | None]:
    if not value:
        return "null" if value is None else "empty", None
    try:
        document = json.loads(value)
    except ValueError:
        return "plain", value
    if not isinstance(document, dict):
        return "not_object", None
    comment = document.get("comment")
    return (
        ("json", comment)
        if isinstance(comment, str) and comment
        else ("no_comment", None)
    )


def records(data_dir: str) -> list[dict]:
    """Return the comment topic's messages with ``key``, ``value`` and ``comment`` added."""
    messages = []
    for row in read(data_dir, "topic_messages"):
        if row["topic"] == "incoming-order":
            value = (
                None
                if row["msg_value"] is None
                else row["msg_value"].decode(errors="replace")
            )
            key = row["msg_partition"], row["msg_offset"]
            messages.append(
                row | dict(key=key, value=value, comment=parse_payload(value)[1])
            )
    return messages


def messages_by_key(data_dir: str) -> dict[tuple[int, int], dict]:
    return {row["key"]: row for row in records(data_dir)}


def word_pieces(word: str, ranks: dict[tuple[str, str], int]) -> list[str]:
    pieces = (" ".join(word) + "</w>").split(" ")
    while pairs := [pair for pair in zip(pieces, pieces[1:]) if pair in ranks]:
        left, right = min(pairs, key=ranks.get)
        delimited = "".join(f" {piece} " for piece in pieces)
        pieces = delimited.replace(f" {left}  {right} ", f" {left}{right} ").split()
    return pieces


class PlainModel:
    """Reference inference for a stored model, scoring one text at a time."""

    def __init__(self, data_dir: str, name: str = "v1"):
        self.ids = {
            row["piece"]: row["token_id"] for row in read(data_dir, "subword_vocab")
        }
        merges = read(data_dir, "subword_merges")
        self.ranks = {
            (row["left_piece"], row["right_piece"]): row["merge_rank"] for row in merges
        }
        embeddings = read(data_dir, "model_embeddings")
        self.vectors = {
            row["token_id"]: row["embedding"]
            for row in embeddings
            if row["model_name"] == name
        }
        (self.head,) = (
            row for row in read(data_dir, "model_heads") if row["model_name"] == name
        )

    def tokens(self, text: str) -> list[int]:
        pieces = (
            piece for word in text.split() for piece in word_pieces(word, self.ranks)
        )
        return [self.ids.get(piece, self.ids["<unk>"]) for piece in pieces]

    def pooled(self, tokens: list[int]) -> np.ndarray:
        return np.mean(
            [
                self.vectors[token]
                for token in [self.ids["<s>"], *tokens[:254], self.ids["</s>"]]
            ],
            axis=0,
        )

    def hidden(self, tokens: list[int]) -> np.ndarray:
        return np.tanh(
            self.head["dense_weights"] @ self.pooled(tokens) + self.head["dense_bias"]
        )

    def margin(self, tokens: list[int]) -> float:
        logits = self.head["out_weights"] @ self.hidden(tokens) + self.head["out_bias"]
        return float(logits[1] - logits[0])

    def score(self, text: str | None) -> tuple[int | None, float | None]:
        """Return the prediction and class-1 probability."""
        if not text:
            return None, None
        p1 = sigmoid(self.margin(self.tokens(text)))
        return int(p1 > 0.3), p1


def sigmoid(margin: float) -> float:
    return float(np.exp(-np.logaddexp(0, -margin)))


def train_naive_bayes(training: list[dict]):
    """Train a naive Bayes classifier and return a function mapping cleaned text to its class-1 probability."""
    n_files = Counter(file["label"] for file in training)
    counts = [
        Counter(
            w for f in training if f["label"] == label for w in f["cleaned"].split()
        )
        for label in (0, 1)
    ]
    vocabulary = counts[0].keys() | counts[1].keys()
    smoothed_totals = [count.total() + len(vocabulary) for count in counts]

    def log_likelihood(text: str, label: int) -> float:
        known_words = (word for word in text.split() if word in vocabulary)
        return math.log(n_files[label]) + sum(
            math.log((counts[label][word] + 1) / smoothed_totals[label])
            for word in known_words
        )

    return lambda text: (
        sigmoid(log_likelihood(text, 1) - log_likelihood(text, 0))
        if len(n_files) == 2
        else None
    )


@dataclass
class Node:
    tag: str
    attributes: dict
    ancestors: list[str]
    children: list = field(default_factory=list)

    def descendants(self, tag: str) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag:
                    yield child
                yield from child.descendants(tag)

    def texts(self, without: str | None = None) -> Iterator[str]:
        for child in self.children:
            if isinstance(child, str):
                yield from filter(None, [html.unescape(child).strip()])
            elif child.tag != without:
                yield from child.texts(without)


_MARKUP = re.compile(
    r"""<!--.*?-->|<![^>]*>|<(script|style)\b.*?</\1>|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*)>""",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)=(?:"([^"]*)"|'([^']*)'|(\S*))""")


def parse_html(page: str | None) -> Node:
    page, position = page or "", 0
    stack = [Node("", {}, [])]
    for match in _MARKUP.finditer(page):
        stack[-1].children.append(page[position : match.start()])
        position, (_, closing, tag, attribute_text) = match.end(), match.groups()
        open_tags = [node.tag for node in stack[1:]]
        if closing and tag.lower() in open_tags:
            while stack.pop().tag != tag.lower():
                pass
        elif tag and not closing:
            attributes = {
                name.lower(): html.unescape("".join(value))
                for name, *value in _ATTRIBUTE.findall(attribute_text)
            }
            node = Node(tag.lower(), attributes, open_tags)
            stack[-1].children.append(node)
            if node.tag not in (
                "br",
                "hr",
                "img",
                "input",
                "link",
                "meta",
            ) and not attribute_text.endswith("/"):
                stack.append(node)
    stack[-1].children.append(page[position:])
    return stack[0]


def elements(
    page: str | None, attribute="itemprop", value="text", marker="said", limit=250
) -> list[dict]:
    rows = []
    for pos, node in enumerate(
        n
        for n in parse_html(page).descendants("div")
        if n.attributes.get(attribute) == value
    ):
        text = " ".join(node.texts())
        rules = {
            "quoted": "blockquote" in node.ancestors,
            "marker": re.search(rf"\b{marker}\b", text),
            "too_long": len(text) > limit,
            "kept": True,
        }
        verdict = next(name for name, applies in rules.items() if applies)
        rows.append(
            dict(pos=pos, node=node, text=text, verdict=verdict, comment=clean(text))
        )
    return rows


def kept(page: str | None, **rules) -> list[dict]:
    return [
        element for element in elements(page, **rules) if element["verdict"] == "kept"
    ]


def distinct_fetches(data_dir: str) -> list[dict]:
    """Return fetches deduplicated by ``page_id``, oldest first."""
    pages_by_id = {page["page_id"]: page for page in read(data_dir, "forum_pages")}
    return sorted(
        pages_by_id.values(), key=lambda page: (page["fetched_at"], page["page_id"])
    )


def successful_fetches(data_dir: str) -> list[dict]:
    return [
        page
        for page in distinct_fetches(data_dir)
        if page["http_status"] == 200 and page["html"]
    ]


def latest_pages_by_thread(
    data_dir: str,
) -> Iterator[tuple[dict, dict[int, dict | None]]]:
    """Yield each thread with a mapping from page number to the latest fetch of that page."""
    latest_by_url = {page["url"]: page for page in distinct_fetches(data_dir)}
    for thread in read(data_dir, "forum_threads"):
        page_numbers = range(1, (thread["num_pages"] or 0) + 1)
        yield thread, {
            number: latest_by_url.get(f"{thread['base_url']}/page-{number}")
            for number in page_numbers
        }


def harvest(data_dir: str) -> list[tuple]:
    return [
        (thread["thread_id"], page_number, element["pos"], element["comment"])
        for thread, pages in latest_pages_by_thread(data_dir)
        for page_number, page in pages.items()
        for element in kept(page and page["html"])
    ]


def posts(data_dir: str) -> dict[int, tuple]:
    latest_posts = {}
    for page in distinct_fetches(data_dir):
        for article in reversed(list(parse_html(page["html"]).descendants("article"))):
            timestamps = [
                node.attributes.get("datetime") for node in article.descendants("time")
            ]
            quotes = [
                node.attributes.get("data-quote")
                for node in article.descendants("blockquote")
            ]
            bodies = [
                " ".join(node.texts(without="blockquote"))
                for node in article.descendants("div")
                if node.attributes.get("itemprop") == "text"
                and "blockquote" not in node.ancestors
            ]
            latest_posts[_parse_long(article.attributes.get("data-post"))] = (
                page["page_id"],
                article.attributes.get("data-author"),
                _parse_timestamp(next(iter(timestamps), None)),
                _parse_long(
                    next((quote for quote in quotes if quote is not None), None)
                ),
                next(iter(bodies), None),
            )
    return {
        post_id: post for post_id, post in latest_posts.items() if post_id is not None
    }


def _parse_long(text: str | None) -> int | None:
    return int(text) if text and text.isdigit() and int(text) < 2**63 else None


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else None
