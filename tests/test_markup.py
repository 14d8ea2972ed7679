"""Test the single-pass text extractor against a tree-based parser. All pages are synthetic."""

import time
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exolake.functions.markup import Selector, extract_element_text

DESCRIPTION_SELECTOR = Selector("div", "custom-field", "span")
FIELD_START_TAG = '<div class="custom-field">'


@dataclass
class Element:
    tag: str
    classes: list[str]
    children: list = field(default_factory=list)

    def texts(self):
        for child in self.children:
            yield from [child] if isinstance(child, str) else child.texts()

    def matches(self, in_container=False):
        if in_container and self.tag == "span":
            yield self
        in_container = in_container or (
            self.tag == "div" and "custom-field" in self.classes
        )
        for child in self.children:
            if isinstance(child, Element):
                yield from child.matches(in_container)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", [])]
        self.text = ""

    def handle_starttag(self, tag, attrs):
        self.end_text()
        element = Element(tag, (dict(attrs).get("class") or "").split())
        self.path[-1].children.append(element)
        if tag not in ("br", "img"):
            self.path.append(element)

    def handle_endtag(self, tag):
        self.end_text()
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.text += data

    def end_text(self, _=None):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(self.text)
        self.text = ""

    handle_comment = handle_decl = end_text


def extract_text_from_tree(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_text()
    match = next(builder.path[0].matches(), None)
    return match and "".join(text.strip() for text in match.texts()).lower()


HTML_FRAGMENTS = [
    *[FIELD_START_TAG, "<span>", "</span>", "</div>"] * 3,
    "<DIV id=x CLASS='a custom-field'>",
    "<div class=custom-field>",
    '<div class="custom-field-label" data-class="custom-field">',
    '<div title="class=custom-field">',
    '<section class="custom-field">',
    '<SPAN title="a > b">',
    "<span/>",
    *["<p>", "</p>", "<b>", "</B >", "<br>", "<br/>", "<img src='/i.png'>", "</i>"],
    "<!DOCTYPE html>",
    f"<!-- {FIELD_START_TAG}<span>hidden -->",
    "<script>var a = '<span>hidden</div>';</script>",
    "<STYLE>p > b {}</style>",
    *[
        " Gas ",
        "giant",
        "\u00a0É\n",
        "&amp;",
        "&nbsp;",
        "&#x2d;",
        "&lt;b&gt;",
        "1 < 2 > 0",
    ],
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_single_pass_extractor_matches_tree_parser(html):
    assert extract_element_text(html, DESCRIPTION_SELECTOR) == extract_text_from_tree(
        html
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"{FIELD_START_TAG}<span>gas <b>giant</b></span>", "gasgiant"),
        (f"{FIELD_START_TAG}<span></span><span>second</span>", ""),
        (f"{FIELD_START_TAG}</div><span>outside</span>", None),
        (
            f"{FIELD_START_TAG}<span>ends with its parent</div> not here",
            "ends with its parent",
        ),
        (f"{FIELD_START_TAG}<span>cut off wor", "cut off wor"),
        (f"{FIELD_START_TAG}<span>cut</sp", "cut"),
        pytest.param(
            f"{FIELD_START_TAG}<span>&#{'0' * 5000}65;&#{'9' * 5000};",
            "a\ufffd",
            id="digits",
        ),
        (
            f"<p>{FIELD_START_TAG}<span>ends with an ancestor</p> not here",
            "ends with an ancestor",
        ),
        (f'{FIELD_START_TAG}<span>cut<a title="x > y', "cut"),
        (f"{FIELD_START_TAG}<span>cut<!-- never closed </span>", "cut"),
        ('<div class="Custom-Field"><span>other class</span>', None),
    ],
)
def test_handles_malformed_and_edge_case_markup(html, text):
    assert extract_element_text(html, DESCRIPTION_SELECTOR) == text


def test_selector_allows_same_outer_and_inner_tag():
    assert (
        extract_element_text("<div>a<div>b</div>c</div>", Selector("DIV", None, "div"))
        == "b"
    )


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<a b="', "<!--", "<p></i>", "<script ", "<a =  "]
)
def test_pathological_input_is_parsed_in_linear_time(junk):
    start_time = time.process_time()
    extract_element_text(
        f"{FIELD_START_TAG}<span>{junk * 100_000}", DESCRIPTION_SELECTOR
    )
    assert time.process_time() - start_time < 5
