"""Spreadsheet exports: read named sheets from a folder of ``.xlsx`` workbooks.

Workbooks are read as binary files and decoded inside ``mapInPandas``, so
files are spread over the executors and no workbook passes through the
driver.  Decoding uses only the standard library (``zipfile`` and
``xml.etree``): shared and inline strings, numbers, booleans, skipped
cells and Excel serial dates are understood.  Sheets are read row by row and passed on in frames of
``FRAME`` rows, so memory holds a workbook's file and its shared strings but never a whole sheet.  Header cells are matched to
the declared schema in snake_case (``Order ID`` -> ``order_id``); values are
cast to the declared types and missing cells become NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import re
import sys
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The decoder is shipped to executors by value: it needs only the standard
# library and pandas, so workbooks can be read where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAME = 10_000

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
# Built-in number formats that display a date, and custom formats containing date codes.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
DATE_CODES = re.compile(r"[dmy]", re.IGNORECASE)
# Parts of a format that hold no codes: currencies and colours in brackets, quoted and escaped text.
FORMAT_LITERALS = re.compile(r'\[[^\]]*\]|"[^"]*"|\\.')


class DateNumber(float):
    """A number that its cell's format displays as a date: a date in date and text columns, a number in others."""

    def moment(self) -> dt.datetime:
        return EXCEL_EPOCH + dt.timedelta(days=self)


def header_key(text: str) -> str:
    """Snake_case form of a header cell: lower case, runs of other characters become '_'."""
    return re.sub(r"[^0-9a-z]+", "_", str(text).strip().lower()).strip("_")


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles that format numbers as dates."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in root.iterfind("m:numFmts/m:numFmt", NS)}
    dated = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or (fid in custom and DATE_CODES.search(FORMAT_LITERALS.sub("", custom[fid]))):
            dated.add(i)
    return dated


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(PKG_REL)}
    for s in wb.iterfind("m:sheets/m:sheet", NS):
        if s.get("name") == sheet:
            target = targets[s.get(REL_NS)].lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def _elements(stream, tag: str):
    """Elements called ``tag`` one after another, each forgotten before the next is read."""
    events = ET.iterparse(stream, events=("start", "end"))
    parents = []
    for event, node in events:
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{NS['m']}}}{tag}":
            yield node
            parents[-1].remove(node)


def read_sheet(content: bytes, sheet: str):
    """Yield the rows of one sheet as lists of Python values, the header row first."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    path = _sheet_path(zf, sheet)
    if path is None:
        return
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as stream:
            shared = [_text(si) for si in _elements(stream, "si")]
    dated = _date_styles(zf)
    with zf.open(path) as stream:
        for row in _elements(stream, "row"):
            values = {}
            for pos, c in enumerate(row.iterfind("m:c", NS)):
                idx = _col_index(c.get("r")) if c.get("r") else pos
                kind = c.get("t", "n")
                v = c.find("m:v", NS)
                if kind == "inlineStr":
                    values[idx] = _text(c)
                elif v is None:
                    continue
                elif kind == "s":
                    values[idx] = shared[int(v.text)]
                elif kind == "b":
                    values[idx] = v.text == "1"
                elif kind in ("str", "e"):
                    values[idx] = v.text
                else:
                    values[idx] = (DateNumber if int(c.get("s", "0")) in dated else float)(v.text)
            width = max(values) + 1 if values else 0
            yield [values.get(i) for i in range(width)]


def _to_type(value, typ: T.DataType):
    """A cell as the column's type; numbers that can't be read give NULL, as in text exports."""
    try:
        return _converted(value, typ)
    except (TypeError, ValueError, OverflowError):
        return None


def _converted(value, typ: T.DataType):
    if value is None:
        return None
    if isinstance(typ, T.StringType):
        if isinstance(value, DateNumber):
            return value.moment().strftime("%m/%d/%Y")
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        return str(value)
    if isinstance(typ, (T.IntegerType, T.LongType)):
        return int(float(value))
    if isinstance(typ, T.DoubleType):
        return float(value)
    if isinstance(typ, T.BooleanType):
        return bool(value)
    if isinstance(typ, T.DateType):
        return value.moment().date() if isinstance(value, DateNumber) else None
    return value


def _decoder(sheet: str, schema: T.StructType):
    names = [f.name for f in schema.fields]

    def decode(batches):
        for pdf in batches:
            for content in pdf["content"]:
                rows = read_sheet(bytes(content), sheet)
                header = [header_key(h) if h is not None else None for h in next(rows, [])]
                pos = {name: header.index(name) for name in names if name in header}
                filled = (r for r in rows if any(v is not None for v in r))
                while some := list(itertools.islice(filled, FRAME)):
                    out = [[_to_type(r[pos[f.name]] if f.name in pos and pos[f.name] < len(r) else None, f.dataType)
                            for f in schema.fields] for r in some]
                    frame = pd.DataFrame(out, columns=names)
                    yield frame.astype(object).where(frame.notna(), None)

    return decode


def decode_workbooks(files: DataFrame, sheet: str, schema: T.StructType) -> DataFrame:
    """Rows of sheet ``sheet`` from a table that holds one workbook per row in ``content``."""
    return files.select("content").mapInPandas(_decoder(sheet, schema), schema)


def scan_workbooks(spark: SparkSession, path: str, sheet: str, schema: T.StructType,
                   glob: str = "*.xlsx") -> DataFrame:
    """Rows of sheet ``sheet`` from every workbook under ``path``, typed by ``schema``.

    Workbooks lacking the sheet contribute no rows.  Each file is decoded by
    one task; files are spread over the cluster by the binary-file scan.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true").load(path)
    return decode_workbooks(files, sheet, schema)


def social_workbooks(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The social shop's ``Orders`` and ``Adjustments`` sheets as typed tables."""
    from .exports import SCHEMAS

    return {
        "social_orders": scan_workbooks(spark, path, "Orders", SCHEMAS["social_orders"]),
        "social_adjustments": scan_workbooks(spark, path, "Adjustments", SCHEMAS["social_adjustments"]),
    }
