"""Sinks and scans: what is written reads back equal.

Company names and tickers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelake.schemas import CONSTITUENTS, LAKE_BARS
from pricelake.sources.fetcher_files import read_fetcher_files
from pricelake.sources.lake import read_lake, read_ticker, replace_slices, write_lake
from pricelake.sources.members_csv import read_members_csv, write_members_csv
from pricelake.sources.ticker_folders import read_ticker_folders, write_ticker_folders
from pricelake.sources.warehouse import Warehouse, read_format, write_format
from tests.conftest import as_bag

ODD_MEMBERS = [
    ("AAA", 'Alpha "A", Inc.', "Tech", "Software"),
    (" BBB", "Beta, Gamma & Delta Ltd", "Tech ", "Hard\"ware"),
    ("ÇÖ", "Ōkai Sørensen Müller AG", None, "Biotech"),
    ("LONG", "Very long name " * 40, "health", None),
    ("AAA", 'Alpha "A", Inc.', "Tech", "Software"),
]


def lake_rows(tickers):
    rows = []
    for i, ticker in enumerate(tickers):
        for year in (2019, 2020):
            day = dt.date(year, 12, 31)
            rows.append((i, ticker, year, day, 1.0, 2.0, 0.5, 1.5, 100, 0.0, 0.0))
            rows.append((i, ticker, year, day, 1.0, 2.0, 0.5, None, None, 0.0, 0.0))
    return rows


def test_member_csv_round_trip_keeps_every_value(spark, scratch):
    members = spark.createDataFrame(ODD_MEMBERS, CONSTITUENTS)
    path = os.path.join(scratch, "members")
    write_members_csv(members, path)
    write_members_csv(members, path)
    back = read_members_csv(spark, path)
    assert sorted(back.collect(), key=str) == sorted(members.collect(), key=str)


def test_member_csv_reader_rejects_a_renamed_header(spark, scratch):
    path = os.path.join(scratch, "renamed")
    spark.createDataFrame([("A", "B", "C", "D")], "Symbol string, Company string, `GICS Sector` string, `GICS Sub-Industry` string").write.option("header", "true").csv(path)
    with pytest.raises(Exception):
        read_members_csv(spark, path).collect()


def test_ticker_folders_recover_tickers_exactly(spark, scratch):
    tickers = ["^IDX", "B C", "A+B", "X.Y", " LEAD", "pct%", "%2E", ".DJI", "_X", "BRK/B", ".."]
    df = spark.createDataFrame(lake_rows(tickers), LAKE_BARS)
    root = os.path.join(scratch, "stocks")
    assert write_ticker_folders(df, root).agg(F.sum("n_rows")).first()[0] == df.count()
    # An empty file from a fetch before listing, and a file with an extra column.
    os.makedirs(os.path.join(root, "EMPTY"))
    pq.write_table(
        pa.table({"delivery_id": pa.array([], pa.int64()), "date": pa.array([], pa.null())}),
        os.path.join(root, "EMPTY", "EMPTY_2015.parquet"),
    )
    extra = pa.table(
        {
            "delivery_id": [99],
            "year": pa.array([2021], pa.int32()),
            "date": [dt.date(2021, 1, 4)],
            "open": [1.0],
            "high": [1.0],
            "low": [1.0],
            "close": [1.0],
            "volume": [5],
            "dividends": [0.0],
            "stock_splits": [0.0],
            "extra": ["ignored"],
        }
    )
    os.makedirs(os.path.join(root, "EXTRA"))
    pq.write_table(extra, os.path.join(root, "EXTRA", "EXTRA_2021.parquet"))
    back = read_ticker_folders(spark, root)
    expected = sorted(df.collect(), key=str) + [
        (99, "EXTRA", 2021, dt.date(2021, 1, 4), 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0)
    ]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected), key=str)


def test_lake_files_give_only_the_columns_asked_for(spark, scratch):
    path = os.path.join(scratch, "lake")
    rows = spark.createDataFrame(lake_rows(["AAA", "BBB"]), LAKE_BARS)
    write_lake(rows, path)
    found = read_lake(spark, path, ["close", "ticker"])
    assert as_bag(found.collect()) == as_bag(rows.select("close", "ticker").collect())
    assert "volume" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_slice_files_have_dictionaries_only_for_repeating_values(spark, scratch):
    path = os.path.join(scratch, "lake")
    write_lake(spark.createDataFrame(lake_rows(["AAA"]), LAKE_BARS), path)
    files = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name == "bars.parquet"]
    group = pq.ParquetFile(files[0]).metadata.row_group(0)
    columns = [group.column(i) for i in range(group.num_columns)]
    coded = {c.path_in_schema for c in columns if c.has_dictionary_page}
    assert coded == {"delivery_id", "dividends", "stock_splits"}


def test_lake_replaces_only_written_slices_and_prunes_reads(spark, scratch):
    path = os.path.join(scratch, "lake")
    first = spark.createDataFrame(lake_rows(["AAA", "BBB", " QVR"]), LAKE_BARS)
    write_lake(first, path)
    write_lake(first, path)
    assert read_lake(spark, path).count() == first.count()
    second = spark.createDataFrame(
        [(7, "AAA", 2020, dt.date(2020, 6, 1), 9.0, 9.0, 9.0, 9.0, 9, 0.0, 0.0)], LAKE_BARS
    )
    write_lake(second, path, only_written_slices=True)
    back = read_lake(spark, path)
    replaced = back.where((F.col("ticker") == "AAA") & (F.col("year") == 2020)).collect()
    assert [r.delivery_id for r in replaced] == [7]
    others = back.where(~((F.col("ticker") == "AAA") & (F.col("year") == 2020)))
    expected = first.where(~((F.col("ticker") == "AAA") & (F.col("year") == 2020)))
    assert sorted(others.collect(), key=str) == sorted(expected.collect(), key=str)
    one = read_ticker(spark, path, " QVR")
    assert one.count() == 4
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ticker" in plan
    assert read_ticker(spark, path, "NOPE").count() == 0


def test_a_slice_is_one_file_with_none_beside_it(spark, scratch):
    path = os.path.join(scratch, "lake")
    rows = spark.createDataFrame(lake_rows(["AAA", "BBB"]), LAKE_BARS)
    slices = rows.select("ticker", "year").distinct()
    write_lake(rows.repartition(4), path)
    replace_slices(rows, slices.where("ticker = 'BBB'"), path)
    files = [name for folder, _, names in os.walk(path) for name in names if "year=" in folder]
    assert len(files) == slices.count()


def test_tasks_write_new_slices_into_the_folders_that_spark_names(spark, scratch):
    tickers = [" QVR", "A+B", "^C", "D/E=1", "50%", "it's", "É.x", "[{?}]", 'a"b#c:d*e\\f', "_G", "", None]
    rows = spark.createDataFrame([r for t in tickers for r in lake_rows([t])], LAKE_BARS)
    by_spark, path = os.path.join(scratch, "by_spark"), os.path.join(scratch, "lake")
    rows.write.partitionBy("ticker", "year").parquet(by_spark)
    write_lake(rows, path)

    def slices(root):
        return {os.path.relpath(folder, root) for folder, _, _ in os.walk(root) if "year=" in folder}

    assert slices(path) == slices(by_spark)
    assert as_bag(read_lake(spark, path).collect()) == as_bag(read_lake(spark, by_spark).collect())
    makers = {pq.ParquetFile(f).metadata.created_by.split()[0] for f in glob.glob(f"{path}/*/*/*.parquet")}
    assert makers == {"parquet-cpp-arrow"}
    assert sorted(os.listdir(path)) == sorted([*{s.split("/")[0] for s in slices(path)}, "_SUCCESS"])


def test_tasks_replace_slices_as_they_write_new_ones(spark, scratch):
    path = os.path.join(scratch, "lake")
    rows = spark.createDataFrame(lake_rows(["AAA", "B C"]), LAKE_BARS)
    slices = rows.select("ticker", "year").distinct()
    write_lake(rows, path)
    replace_slices(rows.withColumn("volume", F.lit(77).cast("long")), slices, path)
    assert {r.volume for r in read_lake(spark, path).collect()} == {77}
    makers = {pq.ParquetFile(f).metadata.created_by.split()[0] for f in glob.glob(f"{path}/*/*/*.parquet")}
    assert makers == {"parquet-cpp-arrow"}


def test_slices_that_spark_has_written_are_replaced_whole(spark, scratch):
    path = os.path.join(scratch, "lake")
    rows = spark.createDataFrame(lake_rows(["AAA", "B C"]), LAKE_BARS)
    rows.write.partitionBy("ticker", "year").parquet(path)
    aaa = rows.where("ticker = 'AAA'").withColumn("volume", F.lit(77).cast("long"))
    replace_slices(aaa, aaa.select("ticker", "year"), path)
    expected = aaa.union(rows.where("ticker <> 'AAA'"))
    assert as_bag(read_lake(spark, path).collect()) == as_bag(expected.collect())


def test_a_whole_lake_takes_no_task_for_each_ticker(spark, scratch):
    path = os.path.join(scratch, "lake")
    rows = spark.createDataFrame([r for n in range(40) for r in lake_rows([f"T{n}"])], LAKE_BARS)
    write_lake(rows, path)
    spark.sparkContext.setJobGroup("whole-lake", "read a lake of 40 tickers")
    found = read_lake(spark, path).collect()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("whole-lake") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setJobGroup("", "")
    assert as_bag(found) == as_bag(rows.collect())
    assert max(stage.numTasks for stage in stages if stage) < 40


def test_reading_one_ticker_lists_no_other(spark, scratch):
    path = os.path.join(scratch, "lake")
    write_lake(spark.createDataFrame(lake_rows(["AAA", "BBB"]), LAKE_BARS), path)
    # Spark refuses a lake with such a folder as soon as it lists it.
    os.makedirs(f"{path}/ticker=BBB/month=1")
    pq.write_table(pa.table({"volume": [1]}), f"{path}/ticker=BBB/month=1/bars.parquet")
    assert {r.ticker for r in read_ticker(spark, path, "AAA").collect()} == {"AAA"}


def test_fetcher_files_tell_ticker_and_year_by_their_names(spark, scratch):
    root = os.path.join(scratch, "a_1.parquet", "stocks_2")
    names = ["A_B/A_B_2020", ".DJI/.DJI_2021", "C+D/C+D_x", "E/_hidden_2020"]
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"))
        pq.write_table(pa.table({"Date": ["2020-01-02"], "Close": [1.5]}), f"{root}/{name}.parquet")
    bars = read_fetcher_files(spark, root)
    assert sorted((r.ticker, r.year, r.close) for r in bars.collect() if r.year) == [(".DJI", 2021, 1.5), ("A_B", 2020, 1.5)]
    assert [r.ticker for r in bars.where("year is null").collect()] == ["C+D"]
    assert "FileScan" not in bars._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_named_format_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame(lake_rows(["AAA", "^B"]), LAKE_BARS)
    path = os.path.join(scratch, fmt)
    write_format(df, path, fmt)
    write_format(df, path, fmt)
    back = read_format(spark, path, fmt, LAKE_BARS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_warehouse_publish_replace_append_and_date_range(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS wh_test LOCATION '{scratch}/db'")
    wh = Warehouse(spark, "wh_test", f"{scratch}/tables")
    rows = spark.createDataFrame(
        [("AAA", dt.date(2019, 5, 1), 1.0), ("BBB", dt.date(2020, 5, 1), 2.0)],
        "ticker string, date date, close double",
    )
    wh.publish(rows, "t", period="year", cluster_by="ticker")
    wh.publish(rows, "t", period="year", cluster_by="ticker")
    assert wh.table("t").count() == 2
    assert wh.table("t").columns == ["ticker", "date", "close"]
    wh.publish(rows, "t", mode="append", period="year", cluster_by="ticker")
    assert wh.table("t").count() == 4
    ranged = wh.date_range("t", dt.date(2020, 1, 1), dt.date(2020, 12, 31))
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date_year" in plan
    assert ranged.count() == 2


def test_replacing_slices_can_empty_one(spark, scratch):
    path = os.path.join(scratch, "lake")
    write_lake(spark.createDataFrame(lake_rows(["AAA", "it's", "B C"]), LAKE_BARS), path)
    slices = spark.createDataFrame(
        [("AAA", 2020), ("it's", 2019), ("B C", 2019)], "ticker string, year int"
    )
    new_rows = spark.createDataFrame(
        [(8, "AAA", 2020, dt.date(2020, 2, 3), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0)], LAKE_BARS
    )
    replace_slices(new_rows, slices, path)
    kept = sorted({(r.ticker, r.year) for r in read_lake(spark, path).collect()})
    assert kept == [("AAA", 2019), ("AAA", 2020), ("B C", 2020), ("it's", 2020)]
    assert [r.delivery_id for r in read_lake(spark, path).where("ticker = 'AAA' AND year = 2020").collect()] == [8]
