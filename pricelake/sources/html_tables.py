"""Member tables extracted from stored copies of the listing page.

Each page is parsed where it lies, inside a Spark task, with the standard
library's HTML parser over Arrow batches (``mapInArrow``); pages are never
brought to the driver. A page is valid when its table at a given zero-based
index (counting every ``<table>`` element in document order) has a header row
naming the four member columns. A cell's value is its text with tags removed
(the text inside them kept), entities decoded and outer white space trimmed.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricelake.storage import ship_package

# Header cells of the member table, mapped to our column names.
MEMBER_HEADERS = {
    "Ticker": "ticker",
    "Company": "company_name",
    "GICS Sector": "sector",
    "GICS Sub-Industry": "sub_industry",
}
MEMBER_TABLE_INDEX = 4

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("sub_industry", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


class _Tables(HTMLParser):
    """Collects every table's rows of cell texts, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self._open: list[int] = []
        self._cells: list[list[str] | None] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self._open.append(len(self.tables) - 1)
            self._cells.append(None)
        elif not self._open:
            return
        elif tag == "tr":
            self._close_cell()
            self.tables[self._open[-1]].append([])
        elif tag in ("td", "th"):
            self._close_cell()
            if not self.tables[self._open[-1]]:
                self.tables[self._open[-1]].append([])
            self._cells[-1] = []

    def handle_endtag(self, tag):
        if not self._open:
            return
        if tag in ("td", "th", "tr"):
            self._close_cell()
        elif tag == "table":
            self._close_cell()
            self._open.pop()
            self._cells.pop()

    def handle_data(self, data):
        # The text of a nested table also belongs to the cells around it.
        for cell in self._cells:
            if cell is not None:
                cell.append(data)

    def _close_cell(self):
        if self._cells and self._cells[-1] is not None:
            self.tables[self._open[-1]][-1].append("".join(self._cells[-1]).strip())
            self._cells[-1] = None


def member_rows(html: str, table_index: int = MEMBER_TABLE_INDEX) -> tuple[list[dict], str | None]:
    """The member rows of one page, or the reason the page has none."""
    parser = _Tables()
    parser.feed(html)
    parser.close()
    if len(parser.tables) <= table_index:
        return [], f"page has {len(parser.tables)} tables, none at index {table_index}"
    rows = parser.tables[table_index]
    header = rows[0] if rows else []
    missing = [h for h in MEMBER_HEADERS if h not in header]
    if missing:
        return [], f"table {table_index} lacks header " + ", ".join(missing)
    where = {column: header.index(h) for h, column in MEMBER_HEADERS.items()}
    members = [
        {column: (cells[i] if i < len(cells) else None) for column, i in where.items()}
        for cells in rows[1:]
    ]
    return members, None


def _extract_batches(batches, table_index: int):
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("fetched_at", pa.timestamp("us", tz="UTC")),
            ("row_number", pa.int32()),
            ("ticker", pa.string()),
            ("company_name", pa.string()),
            ("sector", pa.string()),
            ("sub_industry", pa.string()),
            ("problem", pa.string()),
        ]
    )
    for batch in batches:
        out = {name: [] for name in schema.names}
        pages = batch.to_pydict()
        for page_id, url, fetched_at, html in zip(
            pages["page_id"], pages["url"], pages["fetched_at"], pages["html"]
        ):
            members, problem = member_rows(html or "", table_index)
            without_rows = [dict.fromkeys(MEMBER_HEADERS.values())]
            for number, row in enumerate(members or without_rows):
                out["page_id"].append(page_id)
                out["url"].append(url)
                out["fetched_at"].append(fetched_at)
                out["row_number"].append(number if members else None)
                for column in MEMBER_HEADERS.values():
                    out[column].append(row[column])
                out["problem"].append(problem)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def extract_member_tables(pages: DataFrame, table_index: int = MEMBER_TABLE_INDEX) -> DataFrame:
    """Parse every page: member rows of valid pages (``problem`` NULL), and one
    row naming the problem for each page without a valid member table.

    A valid page whose member table is empty gives one row without a
    ``row_number``, so that it still counts as a valid page."""
    ship_package(pages.sparkSession)
    columns = pages.select("page_id", "url", "fetched_at", "html")
    return columns.mapInArrow(lambda it: _extract_batches(it, table_index), EXTRACT_SCHEMA)
