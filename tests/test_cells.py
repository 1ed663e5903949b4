"""Tables as cells and nested tables, on small made-up pages."""

import html

from statloom.sources import pages as P
from statloom.sources.cells import page_cells, page_tables_as_cells, table_cells
from tests.html_tree import parse

PAGE = """<p>before<td>no table</td></p><TABLE id=outer><caption>c</caption><thead><th data-stat="a">A &amp;&nbsp;  B<th>open
<tr><td csk="3" data-append-csv="x1"><a>no</a><a href="/p?a=1&amp;b=2">O&#39;N<b>ea</b>l</a><a href="/q">q</a>
<script>var t = "<td>no</td>";</script><!-- <td>no</td> -->
<table><tr><td>inner <a href="/i">i</a></table> end</td><td></td></tr><tr></tr><tfoot><td>f</tfoot></table>after"""


def test_cells_of_a_page():
    got = [(c["table_no"], c["row_no"], c["cell_no"], c["table_id"], c["is_header"], c["link"], c["text"]) for c in page_cells(PAGE)]
    assert got == [(1, 1, 1, "outer", True, None, "A & B"), (1, 1, 2, "outer", True, None, "open"),
                   (1, 2, 1, "outer", False, "/p?a=1&b=2", "noO'Nealq end"), (2, 1, 1, None, False, "/i", "inner i"),
                   (1, 2, 2, "outer", False, None, ""), (1, 4, 1, "outer", False, None, "f")]
    third = page_cells(PAGE)[2]
    assert (third["stat"], third["person"], third["sort_key"]) == (None, "x1", "3") and page_cells(PAGE)[0]["stat"] == "a"


def test_a_table_around_the_page_adds_one_cell(spark, sf0001):
    for row in spark.read.parquet(f"{sf0001}/web_pages.parquet").limit(20).collect():
        plain, wrapped = page_cells(row["html"]), page_cells(f"<table><tr><td>{row['html']}</td></tr></table>")
        assert wrapped[1:] == [c | {"table_no": c["table_no"] + 1} for c in plain]


def test_cells_of_all_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/web_pages.parquet").collect()
    want = sum(len([e for e in parse(p["html"]).elements() if e.tag in ("th", "td")]) for p in pages)
    assert page_tables_as_cells(spark, odd).count() == want
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "no table")], "page_id bigint, html string")
    assert table_cells(empty).isEmpty()


def test_nested_tables_are_taken_apart(spark):
    inner = "<table id='i{}'><tr><td data-stat='{}'>no</td></tr></table>"
    nested = f"a<table id='o'><tr><td>1{inner.format(1, 'x')}2</td></tr>{inner.format(2, 'y')}</table>b<table id='p'></table>c"
    flat = f"a<table id='o'></table>b<table id='p'><tr></tr></table>"
    rows = spark.createDataFrame([(1, nested), (2, flat), (3, None)], "page_id int, html string")
    got = {r["page_id"]: r["html"] for r in P.with_flat_tables(rows).collect()}
    assert got[2] == flat and got[3] is None
    assert got[1] == (f"abc<table id='o'><tr><td>12</td></tr></table>{inner.format(1, 'x')}{inner.format(2, 'y')}<table id='p'></table>")


def test_players_beside_an_inner_table_are_found(spark):
    body = "".join(f'<tr><th data-append-csv="{p}">{html.escape(p)}</th><td>{t}</td></tr>' for p, t in
                   [("a01", "<table><tbody><tr><th>no</th></tr></tbody></table>"), ("b01", "x")])
    page = f'<table id="players"><thead><tr><th>P</th></tr></thead><tbody>{body}</tbody></table>'
    rows = spark.createDataFrame([(1, "index", page)], "page_id bigint, kind string, html string")
    assert [tuple(r) for r in P.extract_player_index(rows).collect()] == [(1, 0, "a01"), (1, 1, "b01")]
