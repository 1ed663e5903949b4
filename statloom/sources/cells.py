"""Every table of every page as rows of cells, whatever the kind of page.

Tables nest and tags are left open on real pages, so each page is read by an
HTML parser inside the tasks that scan the pages; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from statloom.sources.tables import read_table

CELLS_DDL = ("page_id bigint, table_no int, row_no int, cell_no int, table_id string, is_header boolean, stat string, "
             "person string, sort_key string, link string, text string")
CELL_COLUMNS = [column.split()[0] for column in CELLS_DDL.split(", ")]
ROWS_PER_BATCH = 20_000


class OpenTable:
    """A table whose end tag has not come yet, with its open row and cell."""

    def __init__(self, number: int, table_id: str | None):
        self.number, self.table_id = number, table_id
        self.rows = self.cells = 0
        self.in_row = False
        self.cell: dict | None = None

    def end_row(self) -> None:
        self.in_row, self.cell = False, None

    def start_row(self) -> None:
        self.rows, self.cells = self.rows + 1, 0
        self.in_row, self.cell = True, None


class CellReader(HTMLParser):
    """Collects the cells of one page in ``cells``; text belongs to the open cell of the innermost table."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells: list[dict] = []
        self.open: list[OpenTable] = []
        self.tables = 0

    def handle_starttag(self, tag, attrs):
        held = {name: value or "" for name, value in reversed(attrs)}  # of a repeated attribute the first counts
        if tag == "table":
            self.tables += 1
            self.open.append(OpenTable(self.tables, held.get("id")))
        elif not self.open:
            return
        elif tag == "tr":
            self.open[-1].start_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self.open[-1].end_row()
        elif tag in ("th", "td"):
            self.start_cell(self.open[-1], tag == "th", held)
        elif tag == "a" and "href" in held and self.open[-1].cell and self.open[-1].cell["link"] is None:
            self.open[-1].cell["link"] = held["href"]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash doesn't end a table, row or cell

    def start_cell(self, table: OpenTable, is_header: bool, held: dict[str, str]) -> None:
        if not table.in_row:
            table.start_row()
        table.cells += 1
        table.cell = {"table_no": table.number, "row_no": table.rows, "cell_no": table.cells, "table_id": table.table_id,
                      "is_header": is_header, "stat": held.get("data-stat"), "person": held.get("data-append-csv"),
                      "sort_key": held.get("csk"), "link": None, "text": []}
        self.cells.append(table.cell)

    def handle_endtag(self, tag):
        if not self.open:
            return
        if tag == "table":
            self.open.pop()
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            self.open[-1].end_row()
        elif tag in ("th", "td"):
            self.open[-1].cell = None

    def handle_data(self, data):
        if self.open and self.open[-1].cell and self.cdata_elem not in ("script", "style"):
            self.open[-1].cell["text"].append(data)


def page_cells(html: str) -> list[dict]:
    """The cells of one page in page order."""
    reader = CellReader()
    reader.feed(html)
    reader.close()
    return [cell | {"text": " ".join("".join(cell["text"]).split())} for cell in reader.cells]


def table_cells(pages: DataFrame) -> DataFrame:
    """One row per ``th`` or ``td`` of every table in ``pages`` (``page_id, html``), inner tables included.

    Tables count in page order, rows in their table, cells in their row, all from 1.  A cell that is left open
    ends at the next cell or row of its table.  ``text`` has single spaces and no text of inner tables, scripts
    or comments.  A page without html has no cells; repeated pages give repeated rows.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[dict] = []
        for batch in batches:
            for page_id, html in zip(batch["page_id"], batch["html"]):
                held += [cell | {"page_id": page_id} for cell in page_cells(html)]
                if len(held) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(held, columns=CELL_COLUMNS)
                    held = []
        yield pd.DataFrame(held, columns=CELL_COLUMNS)

    return pages.where("html is not null").select("page_id", "html").mapInPandas(read, CELLS_DDL)


def page_tables_as_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The table cells of all saved pages."""
    return table_cells(read_table(spark, folder, "web_pages"))
