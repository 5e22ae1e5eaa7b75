"""Tests for HTML text extraction. All pages here, well-formed or malformed, are synthetic."""

import random
import re
from html import unescape
from itertools import zip_longest

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from closebook.llm import queries
from closebook.llm.html_text import LayoutConfig, extract_text, render
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import values
from tests.support.rows import read_rows

SPACING_CASES = {
    "<h1>A</h1><p>b  \n c</p><div>d</div><div><div>e</div></div>f": "A\n\nb c\n\nd\ne\nf",
    "a<b> b </b> <i>c</i>d<br> e<br><br>f": "a b cd\ne\n\nf",
    "<p>a<br></p><p></p><p>b": "a\n\nb",
    "x<pre>\n a\n\n  <b>b</b></pre>y": "x\n\n a\n\n  b\n\ny",
    "&lt;p&gt; &copy&#233; a&nbsp;&nbsp;b 1 < 2": "<p> ©é a  b 1 < 2",
    "<blockquote><p>a<p>b</blockquote>c": "  a\n\n  b\n\nc",
}
IMPLIED_TAG_CASES = {
    "<p>a<p>b<div>c</div>d</p>e": "a\n\nb\n\nc\nd\n\ne",
    "<head><title>t</title><meta charset=x>a</i></div></br>b</body>c": "a\nbc",
    "<p hidden>a<p>b": "b",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<h1>a</h2>b": "a\n\nb",
    "<dl><dt>a<dd>b<dt>c</dl>": "a\n  b\nc",
    "<select><option>a<option>b</select>": "a\nb",
    "<a title='x>y' href=a/>b</a><a": "b",
}
VISIBILITY_CASES = {
    '<script>a("</p>")</script><style>b{}</style><!-- <p>c --><template><p>d</template>e': "e",
    "<div style='color:red; DISPLAY: none'>a<div>b</div>c</div>d<input type=hidden value=e>": "d",
    "<p style=visibility:hidden>a<b style='visibility: visible'>b</b>c": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<style>.x, p#y {display:none}</style><i class='w x'>a</i><p id=y>b<p>c": "c",
    "<style>@media print {.z {display:none}}</style><p class=z>a": "a",
    "<svg><title>a</title><path/><text>b</text></svg><span aria-hidden=true>c</span><noscript>d</noscript>": "bc",
}
CSS_CASCADE_CASES = {
    "<style>.tab{display:none}.tab.active{display:block}</style><div class=tab>a</div><div class='tab active'>b": "b",
    "<style>p.show{display:block} p{display:none}</style><p>a<p class=show>b": "b",
    "<style>#x{display:none} p.a.b{display:block}</style><p id=x class='a b'>a<p>b": "b",
    "<style>i{display:none}</style><i style=display:inline>a": "a",
    "<style>p{display:none!important}</style><p style=display:block>a": "",
    "<style media=print>p{display:none}</style><style media='print, screen'>i{display:none}</style><p>a<i>b": "a",
    "<style>@media not print{i{display:none}} @media (max-width:9em){b{display:none}}</style><i>a</i><b>b": "b",
    "<style>.a .b{display:none}</style><p class=a><i><b class=b>a</b></i><p class=b>b": "b",
    "<style>p>b{display:none}</style><p><i><b>a</b></i><b>b": "a",
    "<style>.v{visibility:hidden} [lang='x']{visibility:visible}</style><p class=v>a<b lang=x>b</b><i lang=y>c": "b",
    "<style>ul{display:none} p:hover+ul{display:block}</style><p>a<ul><li>b": "a\n\n- b",
    "<style>p:not(.x), i::after{display:none}</style><p>a<i>b": "ab",
    "<style>a{content:'}'} .js i{display:none}</style><html class=js></html>a<i>b": "a",
    "<body hidden>a</body>b": "",
    "<a hidden>a<a>b": "b",
}
LIST_CASES = {
    "<ul><li>a<ul><li>b<br>c<li>d</ul><li>e</ul>f": "- a\n  - b\n    c\n  - d\n- e\n\nf",
    "<ol start=9><li>a<li>b<br>c<li value=3>d<li hidden>e<li>f": "9. a\n10. b\n    c\n3. d\n4. f",
    "<ol reversed type=A><li>a<li>b</ol>": "B. a\nA. b",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>N<tr><td>a<td align=right>1<tr><td><td>100": "Name  N\na       1\n      100",
    "<table><caption>T<tr><td>a</table>x": "T\na\n\nx",
    "<table><td colspan=2>wide one<td>c<tr><td>a<td>b<td>d</table>": "wide one  c\na  b      d",
    "<table><tr><td rowspan=2>a<td>b<br>c<tr><td>d</table>": "a  b\n   c\n   d",
    "<table><tr><td>電機<td>a<tr><td>e\u0301<td>b</table>": "電機  a\ne\u0301     b",
    "<table>stray<tfoot><td>f<tbody><td><table><td>a<td>b</table><td>c</table>": "stray\na  b  c\nf",
}


@pytest.mark.parametrize(
    ("html", "text"),
    (
        SPACING_CASES
        | IMPLIED_TAG_CASES
        | VISIBILITY_CASES
        | CSS_CASCADE_CASES
        | LIST_CASES
        | TABLE_CASES
    ).items(),
)
def test_renders_expected_text(html, text):
    assert render(html) == text
    assert render("<font><a>" * 1500 + html) == text


def random_block(rng, depth, in_list=False):
    """Return a random block's HTML, its expected lines, and whether blank lines surround it. End tags may be omitted."""
    kind = rng.choice(
        ["p", "div", "hidden", "ul", "ol", "blockquote", "table"][: 7 if depth else 3]
    )

    def wrap_in_tag(tag, html):
        return f"<{tag}>{html}" + rng.choice(["", f"</{tag}>"])

    def generate_children(is_list_item):
        return [random_blocks(rng, depth - 1, is_list_item) for _ in range(2)]

    if kind in ("p", "div"):
        first, second = ("w" * rng.randint(1, 4) for _ in range(2))
        html = f" {first}\n<b> {second}</b><i class=off>x</i>"
        html = (
            wrap_in_tag("p", html)
            if kind == "p"
            else f"<div class='off on'>{html}</div>"
        )
        return html, [f"{first} {second}"], kind == "p"
    if kind == "hidden":
        return (
            f"<div {rng.choice(['hidden', 'class=off', 'style=display:none'])}><p>x</div>",
            [],
            False,
        )
    if kind == "blockquote":
        html, lines = random_blocks(rng, depth - 1, in_list)
        return (
            f"<blockquote>{html}</blockquote>",
            [line and f"  {line}" for line in lines],
            True,
        )
    if kind == "table":
        rows = [generate_children(False) for _ in range(2)]
        width = max(len(line) for (_, left), _ in rows for line in left)
        pairs = (
            pair
            for (_, left), (_, right) in rows
            for pair in zip_longest(left, right, fillvalue="")
        )
        html = "".join(
            wrap_in_tag("tr", "".join(wrap_in_tag("td", cell) for cell, _ in row))
            for row in rows
        )
        return (
            f"<table>{html}</table>",
            [f"{left:{width}}  {right}".rstrip() for left, right in pairs],
            True,
        )
    items, lines = generate_children(True), []
    for marker, (_, (first, *rest)) in zip(
        ["- "] * 2 if kind == "ul" else ["1. ", "2. "], items
    ):
        lines += [marker + first, *(line and " " * len(marker) + line for line in rest)]
    return (
        f"<{kind}>{''.join(wrap_in_tag('li', html) for html, _ in items)}</{kind}>",
        lines,
        not in_list,
    )


def random_blocks(rng, depth, in_list=False):
    html, lines, prev_has_margin = "", [], False
    while not lines or rng.random() < 0.4:
        block_html, block_lines, has_margin = random_block(rng, depth, in_list)
        html += block_html
        if block_lines:
            lines += [""] * bool(
                lines and (prev_has_margin or has_margin)
            ) + block_lines
            prev_has_margin = has_margin
    return html, lines


def test_random_pages_match_reference_layout():
    for seed in range(400):
        html, lines = random_blocks(random.Random(seed), depth=3)
        stylesheet = "<style>.off.on {display: block} .off {display: none}</style>"
        assert render(stylesheet + html, LayoutConfig(column_width=1000)) == "\n".join(
            lines
        ), html


@settings(
    deadline=None,
    database=None,
    max_examples=400,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.sampled_from(
            [
                *"{}()[];:,>+*'\\ @",
                "p",
                ".a",
                "@media",
                "display:none",
                "visibility:x",
                "/*",
            ]
        )
    )
)
def test_malformed_css_does_not_hide_unmatched_elements(css_tokens):
    text = render(f"<style>{''.join(css_tokens)}</style><p class=a>a</p><div>b</div>")
    assert text.endswith("b") or "*" in css_tokens


TAGS = st.sampled_from(
    "p div b a li ul ol dd table tr td th tbody caption h1 pre br option blockquote button".split()
)


@settings(
    deadline=None,
    database=None,
    max_examples=400,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.tuples(st.sampled_from(["", "/"]), TAGS), max_size=40))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    text = render(
        "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    )
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><tr><td>",
        "<table>",
        "<p><table><td><blockquote>",
    ],
)
def test_handles_deep_nesting(opening):
    assert render(f"{opening}w " * 3000 + "<i hidden>x").count("w") == 3000
    assert render(opening * 3000 + "<i hidden>x") == ""


def test_one_long_cell_does_not_pad_all_rows():
    text = render(f"<table><tr><td>{'x' * 9000}<td>a" + "<tr><td>b<td>c" * 1000)
    assert "x" * 9000 + "  a" in text and len(text) < 100_000


def test_preserves_visible_words_in_sample_pages(spark, sample_dir):
    texts = dict(values(queries.page_texts(spark, sample_dir), "page_id", "text"))
    for page in read_rows(sample_dir, "pages"):
        visible_text = unescape(
            re.sub(
                r"(?s)<head>.*?</head>|<!--.*?-->|</?[a-zA-Z!][^>]*>", " ", page["html"]
            )
        )
        assert re.findall(r"\w+", texts[page["page_id"]]) == re.findall(
            r"\w+", visible_text
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, "&#" + "9" * 5000),
        (4, "<p>word " * 50_000),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text", "n_chars"
    )
    expected = [(1, None), (2, 0), (3, 1), (3, 1), (4, 299_998), (None, 1)]
    assert values(extract_text(pages), "page_id", "n_chars") == expected
    assert extract_text(pages.filter("page_id = 0")).collect() == []
