"""Member tables from stored listing pages.

The pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pricelake.plans import ingest
from pricelake.plans.common import Job
from pricelake.sources.html_tables import extract_member_tables, member_rows

DECOY = "<table><tr><th>Year</th><th>Added</th></tr><tr><td>2020</td><td>OLD</td></tr></table>"


def page(member_table: str, decoys: int = 4) -> str:
    return "<html><body><p>intro</p>" + DECOY * decoys + member_table + "</body></html>"


MEMBER_TABLE = (
    '<table class="wikitable"><tbody>'
    "<tr><th> GICS Sector </th><th>Ticker</th><th>Company</th><th>GICS Sub-Industry</th><th>Note</th></tr>"
    '<tr><td>Chips &amp; Devices</td><td>ZELM</td><td><a href="/w/Z">Zelmark &quot;Z&quot; Corp.</a>'
    '<sup class="reference"><a href="#c3">[3]</a></sup></td><td>Semiconductors</td><td>x</td></tr>'
    "<tr><td>Media</td><td> ^IDX </td><td>Índice, Inc.</td><td>Streaming</td><td></td></tr>"
    "<tr><td>Media</td><td> ^IDX </td><td>Índice, Inc.</td><td>Streaming</td><td></td></tr>"
    "</tbody></table>"
)


def test_fifth_table_rows_as_plain_text():
    rows, problem = member_rows(page(MEMBER_TABLE))
    assert problem is None
    assert rows[0] == {
        "ticker": "ZELM",
        "company_name": 'Zelmark "Z" Corp.[3]',
        "sector": "Chips & Devices",
        "sub_industry": "Semiconductors",
    }
    assert rows[1] == rows[2] and rows[1]["ticker"] == "^IDX"


def test_text_of_a_nested_table_stays_in_the_outer_cell():
    nested = MEMBER_TABLE.replace("<td>Media</td>", "<td>Me<table><tr><td>di</td></tr></table>a</td>", 1)
    rows, _ = member_rows(page(nested))
    assert [r["sector"] for r in rows] == ["Chips & Devices", "Media", "Media"]


def test_pages_without_a_valid_member_table():
    assert member_rows(page(MEMBER_TABLE, decoys=3))[1] is not None
    assert member_rows(page(MEMBER_TABLE, decoys=5))[1] is not None
    renamed = MEMBER_TABLE.replace("<th>Ticker</th>", "<th>Symbol</th>")
    assert "Ticker" in member_rows(page(renamed))[1]
    assert member_rows("")[1] is not None


def test_extraction_runs_per_page_in_tasks(spark):
    stamp = dt.datetime(2024, 7, 1, 12, 0)
    pages = spark.createDataFrame(
        [
            (1, "u1", stamp, page(MEMBER_TABLE)),
            (2, "u2", stamp, page(MEMBER_TABLE, decoys=3)),
            (3, "u3", stamp, page(MEMBER_TABLE)),
        ],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )
    parsed = extract_member_tables(pages).collect()
    rows = [r for r in parsed if r.problem is None]
    problems = [r for r in parsed if r.problem is not None]
    assert sorted({r.page_id for r in rows}) == [1, 3]
    assert len(rows) == 6
    assert [p.page_id for p in problems] == [2]


def write_pages(spark, folder, pages):
    spark.createDataFrame(
        pages, "page_id bigint, url string, fetched_at timestamp, html string"
    ).write.mode("overwrite").parquet(f"{folder}/listing_pages.parquet")


def test_snapshot_comes_from_the_newest_valid_page(spark, scratch):
    older = MEMBER_TABLE.replace("ZELM", "OLDT")
    early, late, latest = (dt.datetime(2024, 7, d, 8, 0) for d in (1, 2, 3))
    write_pages(
        spark,
        scratch,
        [
            (10, "u10", early, page(older)),
            (11, "u11", late, page(MEMBER_TABLE)),
            (12, "u12", latest, page(MEMBER_TABLE, decoys=3)),
        ],
    )
    snapshot = ingest.member_snapshot_ingest(spark, scratch).collect()
    assert sorted(r.ticker for r in snapshot) == ["ZELM", "^IDX", "^IDX"]
    assert {r.company_name for r in snapshot} == {'Zelmark "Z" Corp.[3]', "Índice, Inc."}
    held = Job(spark, scratch).warehouse.table("listing_quarantine").collect()
    assert [(r.page_id, r.url) for r in held] == [(12, "u12")]


def test_newest_valid_page_may_list_no_members(spark, scratch):
    header = MEMBER_TABLE.split("</tr>")[0] + "</tr></tbody></table>"
    days = [dt.datetime(2024, 7, d) for d in (1, 2)]
    write_pages(spark, scratch, [(1, "u1", days[0], page(MEMBER_TABLE)), (2, "u2", days[1], page(header))])
    assert ingest.member_snapshot_ingest(spark, scratch).count() == 0
    assert {r.page_id for r in ingest.html_member_tables(spark, scratch).collect()} == {1}
    assert Job(spark, scratch).warehouse.table("listing_quarantine").count() == 0


def test_snapshot_fails_clearly_without_a_valid_page(spark, scratch):
    write_pages(spark, scratch, [(1, "u1", dt.datetime(2024, 7, 1), page(MEMBER_TABLE, decoys=2))])
    with pytest.raises(ValueError, match="no stored listing page"):
        ingest.member_snapshot_ingest(spark, scratch)
