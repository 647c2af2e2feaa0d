"""Reading markup, on hand-written pages, and page texts against a second reading of the saved pages."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest

from pricewatch import jobs
from pricewatch.functions import markup as M
from pricewatch.operators.pages import CHART_DIV_ID, DROP_TAGS
from tests.conftest import data_dir


def shape(markup: str, as_browsers: bool = False) -> str:
    """Compact tree: tag(children) with text in quotes."""
    nodes = M.parse(markup, as_browsers)

    def show(first: int, last: int) -> str:
        parts, no = [], first
        while no <= last:
            node = nodes[no]
            inner = show(no + 1, node.last)
            parts.append(node.tag + (f"({inner})" if inner else "") if node.tag else repr(node.text))
            no = node.last + 1
        return ",".join(parts)

    return show(0, len(nodes) - 1)


@pytest.mark.parametrize("markup, expected", [
    ("<p>Updated <b>1/2</p> x<div>y</div>", "p('Updated ',b('1/2')),' x',div('y')"),
    ("<b>1<p>2</b>3</p>", "b('1',p('2')),'3'"),
    ("a</i>b<br>c</br>", "'a','b',br,'c'"),
    ("<DIV>a<P>b</p></Div>", "div('a',p('b'))"),
    ("<script>if (a</b>c) '</p>'</SCRIPT >x", "script(\"if (a</b>c) '</p>'\"),'x'"),
    ("1 < 2 <a title='x>y' b=\">\">t</a> & &lt;b&gt;", "'1 < 2 ',a('t'),' & <b>'"),
    ("a<!-- <b> -->b<!doctype x><?php y?></ z>", "'a','b'"),
    ("<ul><li>a<li>b</ul>c", "ul(li('a',li('b'))),'c'"),
    ("<p>open<i>end", "p('open',i('end'))"),
    ("<style>x", "style('x')"), ("", ""), ("<!-- open <b>", ""), ("<", "'<'"),
])
def test_elements_nest_as_their_tags_stand(markup, expected):
    assert shape(markup) == expected


@pytest.mark.parametrize("markup, expected", [
    ("<table><tr><td>a<td>b<tr><th>c</table>d", "table(tr(td('a'),td('b')),tr(th('c'))),'d'"),
    ("<div><table><tr><td>a</div>b</td></tr></table>c</div>", "div(table(tr(td('a','b'))),'c')"),
    ("<table><tbody><tr><td><table><tr><td>in</table><td>out<tbody><tr><td>x</table>",
     "table(tbody(tr(td(table(tr(td('in')))),td('out'))),tbody(tr(td('x'))))"),
    ("<textarea><table></textarea><iframe><b></iframe>", "textarea('<table>'),iframe('<b>')"),
    ("<a>one<a>two</a>", "a('one'),a('two')"),
])
def test_tables_take_their_shape_as_in_browsers(markup, expected):
    assert shape(markup, as_browsers=True) == expected


def test_character_references():
    assert M.decode("&#128;&#x41;&#1;&#x7F;&#xFDD0;&#0;&#xD800;&#x110000;&#129;&amp &notit; &nbsp;& &#; &bogus;") == \
        "€A\x01\x7f﷐���\x81& ¬it; \xa0& &#; &bogus;"


def test_attributes_and_paths():
    markup = '<div><A HREF="/x?a=1&amp;b" href=two Checked id = \'i\'>x</A></div><div><a>y</a><input type=PASSWORD></div>'
    nodes = M.parse(markup)
    assert M.attributes(markup, nodes[1]) == {"href": "/x?a=1&b", "checked": "", "id": "i"}
    assert sorted(M.paths(nodes, frozenset(["a", "input"])).values()) == [
        "/html/body/div[1]/a", "/html/body/div[2]/a", "/html/body/div[2]/input"]
    table = M.parse("<html><body><table><tr><td><a>x</a></table>", as_browsers=True)
    assert list(M.paths(table, frozenset("a")).values()) == ["/html/body/table/tbody/tr/td/a"]


def test_cutting_the_markup_and_the_nodes_agree():
    rows = "".join(f"<tr><td>{i}<b>no</td></tr>" for i in range(40))
    markup = f"<table>{rows}</table><i>x<b>y</b></i>end"
    nodes = M.parse(markup)
    removed = [n for n in nodes if n.tag in ("b", "i")] + M.middle_rows(nodes, 25, 5)
    kept = M.without(nodes, removed)
    again = M.parse(M.cut(markup, removed))
    assert [n[:5] for n in kept] == [n[:5] for n in again]
    assert [n.text for n in kept if not n.tag] == [str(i) for i in [*range(25), *range(35, 40)]] + ["end"]


def test_very_deep_and_very_broken_pages():
    deep = "<div>" * 3000 + "<a>x</a>" + "</div>" * 3000
    nodes = M.parse(deep)
    assert M.paths(nodes, frozenset("a"))[3000].count("/div") == 3000
    assert len(M.parse("<a href=\"" * 20_000)) >= 1


class PlainReader(HTMLParser):
    """Visible text of a pruned page, kept while it is read with a stack of open tags."""

    def __init__(self, dropped):
        super().__init__()
        self.dropped, self.open, self.found, self.charts = dropped, [], [], 0

    def handle_starttag(self, tag, attrs):
        chart = tag == "div" and dict(attrs).get("id") == CHART_DIV_ID and not self.charts
        self.charts += chart
        if tag not in M.VOID:
            self.open.append((tag, chart or tag in self.dropped))

    def handle_endtag(self, tag):
        places = [i for i, (name, _) in enumerate(self.open) if name == tag]
        if places:
            del self.open[places[-1]:]

    def handle_data(self, data):
        if not any(gone for _, gone in self.open):
            self.found.append((data, [name for name, _ in self.open].count("table")))


def test_saved_pages_match_a_second_reading(spark):
    root = data_dir("sf0.01")
    pages = {r.snapshot_id: r for r in spark.read.parquet(f"{root}/snapshots.parquet").join(
        spark.read.parquet(f"{root}/source_profiles.parquet"), "spider").collect()}
    for job in (jobs.page_text, jobs.first_table_text, jobs.all_tables_text):
        rows = job(spark, root).collect()
        assert rows
        for row in rows:
            page = pages[row.snapshot_id]
            reader = PlainReader({*DROP_TAGS, *page.extra_drop_tags})
            reader.feed(page.html)
            reader.close()
            if job is jobs.page_text:
                lines = [line.strip() for line in "\n".join(text for text, _ in reader.found).split("\n")]
                assert row.content == "\n".join(filter(None, lines))
            elif job is jobs.all_tables_text:
                # A nested table's text stands in each table around it as well.
                inside = [word for text, tables in reader.found for word in text.split() * tables]
                assert sorted(row.content.split()) == sorted(inside)
            else:
                assert row.content and reader.found
