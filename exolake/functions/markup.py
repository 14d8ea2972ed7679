"""Extract the text of a single element from HTML pages, tolerating malformed markup.

Spark's XPath functions require well-formed XML, so this step runs in a Python Arrow UDF. Each page
is scanned without building a DOM, from the first candidate container to the target element's end.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_TAG_NAME_PATTERN = r"[a-z][^\s/>]*+"
_RAW_TEXT_PATTERN = "|".join(
    rf"{tag}(?=[\s/>]){_ATTRIBUTES_PATTERN}>.*?(?:</{tag}(?=[\s/>])[^>]*+>?|\Z)"
    for tag in ("script", "style")
)
# A comment, a tag truncated by the end of the page, or a declaration.
_NON_ELEMENT_PATTERN = r"!--.*?(?:-->|\Z)|/?[a-z].*+|[!?/][^>]*+>?"
_REGEX_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_MARKUP_RE = re.compile(
    rf"<(?:{_RAW_TEXT_PATTERN}|(/?)({_TAG_NAME_PATTERN})({_ATTRIBUTES_PATTERN})>|{_NON_ELEMENT_PATTERN})",
    _REGEX_FLAGS,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML void elements, which never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(frozen=True)
class Selector:
    """Selects the first `inner_tag` descendant of an `outer_tag` with an optional `outer_class`."""

    outer_tag: str
    outer_class: str | None
    inner_tag: str

    @cached_property
    def lead_in(self) -> re.Pattern:
        """Regex matching the page prefix before the first `outer_tag` element."""
        markup_pattern = rf"<(?:{_RAW_TEXT_PATTERN}|/?{_TAG_NAME_PATTERN}{_ATTRIBUTES_PATTERN}>|{_NON_ELEMENT_PATTERN})?"
        outer_tag_pattern = rf"<{re.escape(self.outer_tag)}[\s/>]"
        return re.compile(
            rf"(?:[^<]++|(?!{outer_tag_pattern}){markup_pattern})*+", _REGEX_FLAGS
        )


def extract_text_column(html: Column, selector: Selector) -> Column:
    """Apply `extract_element_text` to every page in a column."""

    @F.arrow_udf("string")
    def page_text(pages: pa.Array) -> pa.Array:
        texts = [
            extract_element_text(page, selector) if page else None
            for page in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return page_text(html)


def extract_element_text(html: str, selector: Selector) -> str | None:
    """Return the selected element's lowercased text, or None if no element matches.

    Tags and comments split the text into fragments, which are entity-decoded, stripped and joined
    without a separator. An unclosed element extends to the end of its parent or of the page.
    """
    return _scan_for_element(html, selector, start=selector.lead_in.match(html).end())


def _scan_for_element(html: str, selector: Selector, start: int) -> str | None:
    outer_tag = selector.outer_tag.lower()
    inner_tag = selector.inner_tag.lower()
    open_tags: list[str] = []
    open_counts: dict[str, int] = defaultdict(int)
    outer_depth = inner_depth = text_start = 0
    fragments: list[str] = []
    for token in _MARKUP_RE.finditer(html, start):
        if inner_depth:
            fragments.append(html[text_start : token.start()])
            text_start = token.end()
        closing_slash, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if not closing_slash:
            open_tags.append(tag)
            open_counts[tag] += 1
            if not outer_depth:
                if tag == outer_tag and _has_class(attributes, selector.outer_class):
                    outer_depth = len(open_tags)
            elif not inner_depth and tag == inner_tag:
                inner_depth = len(open_tags)
                text_start = token.end()
        elif start and open_tags and not open_counts[tag]:
            # This end tag may close an element opened in the skipped prefix, which would also
            # close every open element. Rescan from the beginning.
            return _scan_for_element(html, selector, start=0)
        if (
            closing_slash or tag in _VOID_TAGS or attributes.endswith("/")
        ) and open_counts[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag = open_tags.pop()
                open_counts[closed_tag] -= 1
            if len(open_tags) < inner_depth:
                return _join_text_fragments(fragments)
            if len(open_tags) < outer_depth:
                outer_depth = 0
    return (
        _join_text_fragments([*fragments, html[text_start:]]) if inner_depth else None
    )


def _has_class(attributes: str, class_name: str | None) -> bool:
    if class_name is None:
        return True
    attribute_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    return class_name in _decode_entities(attribute_values.get("class", "")).split()


def _join_text_fragments(fragments: list[str]) -> str:
    return "".join(_decode_entities(fragment).strip() for fragment in fragments).lower()


def _decode_entities(text: str) -> str:
    # Truncate numeric character references to stay under Python's int conversion digit limit.
    # Nine digits are already outside the Unicode range, so the result is unaffected.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
