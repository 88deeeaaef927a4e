"""Test HTML-to-text rendering on synthetic pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import to_multiset, prose, with_conflicting_columns
from wardcast.llm.html_text import extract_text, render
from wardcast.llm.queries import page_texts
from wardcast.runtime import create_local_dataframe

CASES = {
    "blocks": (
        "<h1>T</h1>a<div>b</div><div> c\n d </div><p>e</p>f",
        "T\n\na\nb\nc d\n\ne\n\nf",
    ),
    "inline": (
        "a<b>b </b> <i> c</i>&nbsp;&nbsp;d &amp;&lt;&#x41;&copy",
        "ab c  d &<A©",
    ),
    "breaks": ("<br>a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "implied paragraphs": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "preformatted": ("x<pre>\n a  b\r\n\n\tc</pre>y", "x\n\n a  b\n\n\tc\n\ny"),
    "text area": ("<textarea><b>&amp;</textarea>", "<b>&"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>",
        "- a\n  9. b\n     c\n  10. d\n- e",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>x<li value=7>b<li>c</ol>",
        "3. a\n7. b\n6. c",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>C</caption><th>name<th>n<tr><td>a<td>10<tr><td><td>2</table>",
        "C\nname  n\na     10\n      2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<tr><td>漢字<td>d<br>e<td>f",
        "a     b  c\n      wide cell\n漢字  d  f\n      e",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e",
        "a  b  c  e\n   d",
    ),
    "stray in table": ("<table>x<tr><td>a</td>y</tr></table><td>z", "xy\na\n\nz"),
    "unseen": (
        "<style>p{}</style><script>a='</p><b>'</SCRIPT ><!-- <p>c --><template><p>t</template>"
        "<noscript>n</noscript><svg><title/><desc>d</desc></svg>x",
        "x",
    ),
    "hidden": (
        "<div style='DISPLAY: none !important'><div>a</div>b</div>"
        "<span hidden><span>c</span>d</span>"
        "<p style='visibility:hidden'>e<i style='visibility:visible'>f</i><p aria-hidden=true>g",
        "f\n\ng",
    ),
    "display": (
        "a<b style=display:block>b</b>c<p style='display: inline'>d</p>",
        "a\nb\ncd",
    ),
    "folded": (
        "<details>a<summary>b</summary>c</details><details open>d<dialog>e",
        "b\nd",
    ),
    "misnested": ("<b><p>a</b>b</p>c</div></span>d</body></html>e", "ab\n\ncde"),
    "strays": (
        "a < b <3 <a title='x>y' href=z>c</a><?pi?><!DOCTYPE x>d<a href='",
        "a < b <3 cd",
    ),
}
VISIBLE_TAGS = "a b br caption dd div dl h1 li ol option p pre span table tbody td th tr ul".split()
MARKUP = [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
MARKUP += ["<td rowspan=0 colspan=3>"]


@pytest.mark.parametrize(("page", "text"), CASES.values(), ids=CASES)
def test_layout(page, text):
    assert render(page)[1] == text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=40))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    _, text = render("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<table><td>a<td>"]
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    _, text = render(f"{opening}x " * 5000)
    assert text.count("x") == 5000 and len(text) < 200 * 5000


def test_edge_case_pages_produce_one_row_each(spark):
    long_text = prose(250_000, 0)
    pages = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<title> A\n&amp; B</title>c")] * 2,
    ]
    pages.append((3, "u", f"<p>{long_text}"))
    pages_df = create_local_dataframe(
        spark, pages, "page_id long, url string, html string"
    )
    expected = [
        (1, None, None, ""),
        (None, "u", None, ""),
        *[(2, "u", "A & B", "c")] * 2,
    ]
    assert to_multiset(extract_text(with_conflicting_columns(pages_df))) == to_multiset(
        [*expected, (3, "u", None, long_text)]
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_job_preserves_visible_characters_in_order(spark, tiny_data):
    pages_df = spark.read.parquet(f"{tiny_data}/pages.parquet")
    for row in page_texts(spark, tiny_data).join(pages_df, "page_id").collect():
        stripped = html.unescape(
            re.sub(r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>", "", row.html)
        )
        assert re.sub(r"[\s-]", "", row.text) == re.sub(r"[\s-]", "", stripped)
