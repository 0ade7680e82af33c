"""CSV files keep every value, and lines that do not fit the schema are set apart."""

from __future__ import annotations

import tempfile
from pathlib import Path

from demandflow.plans.store_days import imported_store_sales
from demandflow.sources import files
from demandflow.sources.schemas import STORE_DAYS, STORE_MASTER, _schema
from pyspark.sql.types import IntegerType, StringType

TEXTS = [None, "", " ", "P1 ", " a", "a\nb", "a\r\nb", "\r", "\n", '"', '""', 'a"b', "\\", 'a\\"', "a,b", "#x", "NULL",
         "null", "\t", "é", " ", ",", "\x0b"]


def test_csv_round_trip(spark):
    schema = _schema(("id", StringType()), ("n", IntegerType()), ("row", IntegerType()))
    rows = [(t, n, i) for i, t in enumerate(TEXTS) for n in (None, 5)]
    folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/csv"
    files.write_csv(spark.createDataFrame(rows, schema), folder)
    found = [tuple(r) for r in files.read_csv_parts(spark, folder, schema).collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)
    good, bad = files.read_csv_checked(spark, folder, schema)
    assert sorted((tuple(r) for r in good.collect()), key=str) == sorted(rows, key=str)
    assert bad.collect() == []


def test_import_quarantines_lines_that_do_not_fit(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    days = [",".join(STORE_DAYS.names), "1,5,5/15/2015,100,10,1,0,0,1", '1,5," 2/30/2014",,,1,0,a,1', '2,5,"",7,7,1,0,,0',
            "1,5,5/16/2015,many,10,1,0,0,1", "1,5", "1,5,5/17/2015,100,10,1,0,0,1,9"]
    stores = [",".join(STORE_MASTER.names), '1,a,b,70.0,,,1,3,2014,"Jan,Apr,Jul,Oct"', "2,a"]
    for name, lines in (("days", days), ("stores", stores)):
        (folder / name).mkdir()
        (folder / name / "part.csv").write_text("\n".join(lines) + "\n")
    rows = imported_store_sales(spark, f"{folder}/days", f"{folder}/stores", f"{folder}/bad").collect()
    known = ("a", "b", 70.0, None, None, 1, 3, 2014, "Jan,Apr,Jul,Oct")
    assert {tuple(r) for r in rows} == {
        (1, 5, "5/15/2015", 100, 10, 1, 0, "0", 1, *known),
        (1, 5, " 2/30/2014", None, None, 1, 0, "a", 1, *known),
        (2, 5, "", 7, 7, 1, 0, None, 0, *[None] * 9)}
    assert {r.line for r in spark.read.parquet(f"{folder}/bad/store_days").collect()} == set(days[4:])
    assert [r.line for r in spark.read.parquet(f"{folder}/bad/store_master").collect()] == stores[2:]
