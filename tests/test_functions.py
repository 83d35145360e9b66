"""Column helpers on hand-made values (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions import clean_style, param_int, param_string
from eventide.plans.live import BadRequest, parse_day, parse_list


def one_column(spark, rows, ddl, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_style_cleaning(spark):
    rows = [("Style Name: Anime",), (" \tNoir\n",), ("Style Name:Style Name: Retro ",), ("(none)",), ("(empty)",), ("",), (None,), ("anime",), ("Two  Words",), ("Style Name:  ",)]
    got = one_column(spark, rows, "s string", clean_style(F.col("s")))
    assert got == ["Anime", "Noir", "Retro", None, None, None, None, "anime", "Two  Words", None]


def test_parameter_lookup(spark):
    ddl = "event_params array<struct<key:string, value:struct<string_value:string, int_value:bigint>>>"
    rows = [
        ([("a", ("x", None)), ("a", ("y", None))],),
        ([],),
        ([(None, (None, None)), ("n", (None, 7))],),
        ([("n", ("8", None))],),
    ]
    df = spark.createDataFrame(rows, ddl)
    got = [(r[0], r[1]) for r in df.select(param_string("a"), param_int("n")).collect()]
    assert got == [("x", None), (None, None), (None, 7), (None, None)]


def test_request_parsing():
    assert parse_day("20240229", "from") == dt.date(2024, 2, 29)
    for bad in ["20230229", "2024-02-29", "2024022", "", None, "２０２４０１０１"]:
        with pytest.raises(BadRequest):
            parse_day(bad, "from")
    assert parse_list("a,\t, b ,") == ("a", " b ")
    assert parse_list(None) == ()


def test_command_line_writes_a_report(spark):
    import tempfile

    from eventide import jobs
    from eventide.__main__ import main, report_names
    from tests.conftest import data_dir

    assert "feature_funnel" in report_names() and "log" not in report_names()
    out = tempfile.mkdtemp(prefix="eventide-cli-") + "/daily"
    folder = data_dir("sf0.001")
    main(["daily_totals", folder, out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.daily_totals(spark, folder).collect())
