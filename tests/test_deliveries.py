"""Delivered files of any shape: quoted text, reordered headers, large sheets, number formats."""

import io
import tracemalloc

from pyspark.sql import types as T

from storeloom.sources import workbooks
from storeloom.sources.deliveries import decode_text
from test_workbooks import workbook

SHAPE = T.StructType([T.StructField("order_name", T.StringType()), T.StructField("quantity", T.IntegerType()),
                      T.StructField("note", T.StringType()), T.StructField("price", T.DoubleType())])


def test_quoted_breaks_and_reordered_headers(spark):
    # made-up exports
    files = [('﻿Note,Name,Quantity\n"two\nlines, ""quoted""",#1,2\n,#2,x\n\n"",#3,\n',),
             ("Name,Price\r\n#4,1.5\r\n\"#5\",\r\n",), ("Name,Price",), ("",), (None,), (f'Name,Note\n#6,"{"a,b " * 300_000}"\n',)]
    got = decode_text(spark.createDataFrame(files, "content string"), SHAPE, ",", {"name": "order_name"})
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, got.collect())) == [
        ("#1", 2, 'two\nlines, "quoted"', None), ("#2", None, None, None), ("#3", None, None, None),
        ("#4", None, None, 1.5), ("#5", None, None, None), ("#6", None, "a,b " * 300_000, None)]


def test_tabs_separate_fields(spark):
    files = [("name\tnote\n#1\t5\" disc, \"\"new\"\" \n".replace('5" disc, ""new"" ', '"5"" disc, ""new"""'),)]
    got = decode_text(spark.createDataFrame(files, "content string"), SHAPE, "\t", {"name": "order_name"}).first()
    assert (got.order_name, got.note) == ("#1", '5" disc, "new"')


def test_a_long_sheet_is_read_in_bounded_memory():
    rows, out = 100_000, io.BytesIO()
    row = '<row><c t="inlineStr"><is><t>order {0}</t></is></c><c><v>{0}</v></c></row>'
    workbook(out, {"Orders": "".join(row.format(i) for i in range(rows))}, [])
    tracemalloc.start()
    count = sum(1 for _ in workbooks.read_sheet(out.getvalue(), "Orders"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == rows and peak < 10 << 20


def test_amounts_keep_their_value_under_a_date_format():
    cell = workbooks.DateNumber("45658")
    convert = lambda kind: workbooks._to_type(cell, kind)
    assert convert(T.DoubleType()) == 45658.0 and convert(T.IntegerType()) == 45658
    assert convert(T.StringType()) == "01/01/2025" and str(convert(T.DateType())) == "2025-01-01"
