"""Parse an HTML column and extract matching elements."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    inline_outer,
    isnotnull,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from tonesift.workers import apply_in_slices, prepare_workers

# HTML void elements, which have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"[^>=/]*+(?:(?:=\s*+{_VALUE}|/(?!>))[^>=/]*+)*+"
_ATTRIBUTE = re.compile(rf"([^\s/=]++)(?:\s*+(=)\s*+({_VALUE}))?", re.ASCII)

# Matches all non-text markup. An unterminated construct extends to the end of the page.
_MARKUP = re.compile(
    rf"""<(?: (?i: script(?=[\s>]) {_ATTRIBUTES} > .*? (?:</script(?=[\s/>]) [^>]*+ >|\Z) )
            | (?i: style(?=[\s>]) {_ATTRIBUTES} > .*? (?:</style(?=[\s/>]) [^>]*+ >|\Z) )
            | (?P<name>/?[a-zA-Z][^\s/>]*+) (?P<attributes>{_ATTRIBUTES}) (?P<ending>/?>|\Z)
            | !-- (?:-?>|.*?(?:-->|\Z))
            | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)

# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Attribute strings longer than this, such as inline images, are not cached, to limit worker memory use.
_SHORT_ATTRIBUTES_CHARS = 256

# Only outermost matches store ``runs`` (text nodes). Each match's text is a slice of the runs at ``outer_pos``.
_MATCH_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("pos", "outer_pos", "first_run", "n_runs")]
    + [(name, pa.list_(pa.string())) for name in ("ancestors", "runs")]
)


@dataclass(frozen=True)
class Selector:
    """Matches elements by ``tag``, optionally requiring an ``attribute`` and an exact ``value`` for it."""

    tag: str
    attribute: str | None = None
    value: str | None = None

    def accepts(self, attributes: Mapping[str, str | None]) -> bool:
        if self.attribute is None:
            return True
        name = self.attribute.lower()
        return name in attributes and self.value in (None, attributes[name])


class Page:
    """A tokenized HTML page. Each element is identified by the index of its start tag.

    An end tag closes the nearest open element with the same name and all its descendants. Unmatched
    end tags are ignored, and no other tags are implied. Script, style and comment contents are
    skipped. A tag truncated by the end of the page is treated as text. Malformed markup never raises.
    """

    def __init__(self, html: str):
        # Text alternates with the name, attributes and ending of each tag. Only a truncated tag has an empty ending.
        parts = _MARKUP.split(_OVERLONG_ENTITY.sub(r"&#\1", html))
        if parts[-2:-1] == [""]:
            text, name, attributes = parts[-5:-2]
            parts[-5:] = [f"{text}<{name}{attributes}"]
        self._names = [name and name.lower() for name in parts[1::4]]
        self._attributes = parts[2::4]
        endings = parts[3::4]
        self._text_after = parts[4::4]
        self._parents, self._ends = _resolve_nesting(self._names, endings)

    def find(self, selector: Selector, within: int | None = None) -> Iterator[int]:
        """Iterate over matching elements at any depth, in document order."""
        names = self._names
        tag_name = selector.tag.lower()
        indices = (
            range(len(names))
            if within is None
            else range(within + 1, self._ends[within])
        )
        return (
            index
            for index in indices
            if names[index] == tag_name and selector.accepts(self.attributes(index))
        )

    def attributes(self, element: int) -> Mapping[str, str | None]:
        """Return decoded attribute values keyed by lowercase name; attributes without a value map to None."""
        source = self._attributes[element]
        return (
            _parse_attributes_cached(source)
            if len(source) <= _SHORT_ATTRIBUTES_CHARS
            else _parse_attributes(source)
        )

    def ancestors(self, element: int) -> list[str]:
        """Return the tag names of an element's ancestors, outermost first."""
        names = []
        while (element := self._parents[element]) is not None:
            names.append(self._names[element])
        return names[::-1]

    def span(self, element: int) -> range:
        """Return the index range of an element's start tag and all tags nested in it."""
        return range(element, self._ends[element])

    def run_after(self, tag_index: int) -> str:
        """Return the decoded, stripped text between a tag and the next, which may be empty."""
        return unescape(self._text_after[tag_index]).strip()

    def texts(self, element: int, without: str | None = None) -> list[str]:
        """Return an element's decoded, stripped, non-empty text nodes, skipping elements named ``without``."""
        text_nodes, index = [], element
        while index < self._ends[element]:
            if text := self.run_after(index):
                text_nodes.append(text)
            index += 1
            if (
                without
                and index < self._ends[element]
                and self._names[index] == without
            ):
                index = self._ends[index]
        return text_nodes


def _resolve_nesting(
    names: list[str | None], endings: list[str | None]
) -> tuple[list[int | None], list[int]]:
    """Return the parent index and the closing tag index for each start tag."""
    parents = [None] * len(names)
    ends = [len(names)] * len(names)
    innermost, open_counts = None, defaultdict(int)
    for index, name in enumerate(names):
        if name is None:
            continue
        if name[0] == "/":
            name, closed_name = name[1:], None
            while closed_name != name and open_counts[name]:
                closed_name, ends[innermost] = names[innermost], index
                innermost = parents[innermost]
                open_counts[closed_name] -= 1
        elif name in VOID_TAGS or endings[index] == "/>":
            parents[index], ends[index] = innermost, index
        else:
            parents[index], innermost = innermost, index
            open_counts[name] += 1
    return parents, ends


def _parse_attributes(source: str) -> Mapping[str, str | None]:
    return {
        name.lower(): (
            unescape(value[1:-1] if value.startswith(("'", '"')) else value)
            if has_value
            else None
        )
        for name, has_value, value in _ATTRIBUTE.findall(source)
    }


_parse_attributes_cached = lru_cache(maxsize=1_024)(_parse_attributes)


def parse_pages(
    pages: DataFrame,
    output_col: str,
    extract_fn: Callable[[Page], list[tuple]],
    record_type: pa.StructType,
) -> DataFrame:
    """Replace ``html`` with ``output_col``, an array of the ``record_type`` records returned by ``extract_fn``."""
    prepare_workers(pages.sparkSession)

    def parse_distinct(bodies: pa.Array) -> pa.Array:
        encoded = bodies.fill_null("").dictionary_encode()
        records = pa.array(
            [extract_fn(Page(body.as_py())) for body in encoded.dictionary],
            pa.list_(record_type),
        )
        return records.take(encoded.indices)

    @arrow_udf(from_arrow_type(pa.list_(record_type)))
    def parse_html(bodies: pa.Array) -> pa.Array:
        return apply_in_slices(parse_distinct, bodies)

    # Mark as nondeterministic so the optimizer cannot copy the call into a filter and parse each page twice.
    return pages.withColumn(output_col, parse_html.asNondeterministic()("html")).drop(
        "html"
    )


def with_elements(pages: DataFrame, selector: Selector) -> DataFrame:
    """Replace ``html`` with ``elements``: each match's ``pos``, ``ancestors`` and ``text_nodes``.

    Each text node is serialized from Python once, however many matches enclose it. Spark then copies
    it to each match one page at a time, so the copies for a whole batch are never in memory at once.
    """

    def extract_matches(page: Page) -> list[tuple]:
        records = []
        outer_pos = None
        outer_span = range(0)
        for pos, element in enumerate(page.find(selector)):
            span, runs = page.span(element), None
            if element not in outer_span:
                outer_pos = pos
                outer_span = span
                runs = [page.run_after(index) for index in span]
            records.append(
                (
                    pos,
                    outer_pos,
                    element - outer_span.start,
                    len(span),
                    page.ancestors(element),
                    runs,
                )
            )
        return records

    def with_text_nodes(match: Column) -> Column:
        runs = F.slice(
            col("elements")[match["outer_pos"]]["runs"],
            match["first_run"] + 1,
            match["n_runs"],
        )
        text_nodes = array_remove(runs, "").alias("text_nodes")
        return struct(
            match["pos"].alias("pos"), match["ancestors"].alias("ancestors"), text_nodes
        )

    return parse_pages(pages, "elements", extract_matches, _MATCH_TYPE).withColumn(
        "elements", transform("elements", with_text_nodes)
    )


def elements(pages: DataFrame, selector: Selector) -> DataFrame:
    """Return one row per matching element, including nested matches, with the page's other columns."""
    # Use inline_outer: with inline, the optimizer infers a filter that evaluates each page's elements twice more.
    exploded_df = with_elements(pages, selector).select("*", inline_outer("elements"))
    return exploded_df.where(isnotnull("text_nodes")).drop("elements")
