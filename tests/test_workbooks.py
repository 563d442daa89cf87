"""Spreadsheet reader over workbooks built by the test: shared strings, skipped cells, dates."""

import os
import zipfile

from storeloom.sources.exports import SCHEMAS
from storeloom.sources.workbooks import header_key, scan_workbooks, social_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(path, sheets, shared, date_style=True):
    """A minimal .xlsx: ``sheets`` maps a sheet name to its ``<sheetData>`` XML."""
    names = list(sheets)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", "<Types/>")
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">' + "".join(
            f'<Relationship Id="rId{i + 1}" Target="/xl/worksheets/s{i + 1}.xml" Type="ws"/>'
            for i in range(len(names))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        if date_style:
            zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                                         "</cellXfs></styleSheet>")
        for i, n in enumerate(names):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[n]}</sheetData></worksheet>')


# Order ids, handles and amounts are made up for the test.
ORDERS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>SKU ID</t></is></c>'
    '<c r="E1" t="inlineStr"><is><t>Quantity</t></is></c><c r="G1" t="inlineStr"><is><t>Gross Sales</t></is></c>'
    '<c r="L1" t="inlineStr"><is><t>Affiliate Creator</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>45658</v></c><c r="C2" t="inlineStr"><is><t></t></is></c>'
    '<c r="E2"><v>2</v></c><c r="G2"><v>41.5</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>SO2</t></is></c><c r="B3" t="str"><v>13/45/2025</v></c>'
    '<c r="E3"><v>1</v></c><c r="L3" t="s"><v>3</v></c></row>'
    '<row r="4"></row>'
)
ADJ = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Adjustment ID</t></is></c>'
       '<c r="E1" t="inlineStr"><is><t>Adjustment Amount</t></is></c></row>'
       '<row r="2"><c r="A2" t="inlineStr"><is><t>ADJ1</t></is></c><c r="E2"><v>-2.25</v></c></row>')


def test_header_key():
    assert header_key(" Order ID ") == "order_id" and header_key("SKU-ID") == "sku_id"


def test_reads_named_sheets_from_a_folder(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(os.path.join(folder, "week2"))
    workbook(os.path.join(folder, "a.xlsx"), {"Orders": ORDERS, "Adjustments": ADJ},
             ["Order ID", "Order Date", "SO1", " Brew_Kai "])
    workbook(os.path.join(folder, "week2", "b.xlsx"), {"Adjustments": ADJ}, [])
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a workbook")
    tables = social_workbooks(spark, folder)
    orders = sorted(tables["social_orders"].collect(), key=lambda r: r.order_id)
    assert [(r.order_id, r.order_date, r.sku_id, r.quantity, r.gross_sales, r.affiliate_creator, r.currency)
            for r in orders] == [("SO1", "01/01/2025", "", 2, 41.5, None, None),
                                 ("SO2", "13/45/2025", None, 1, None, " Brew_Kai ", None)]
    adj = tables["social_adjustments"].collect()
    assert sorted((r.adjustment_id, r.adjustment_amount) for r in adj) == [("ADJ1", -2.25), ("ADJ1", -2.25)]
    assert tables["social_orders"].schema == SCHEMAS["social_orders"]


def test_missing_sheet_gives_no_rows(spark, scratch):
    workbook(os.path.join(scratch, "only.xlsx"), {"Adjustments": ADJ}, [], date_style=False)
    assert scan_workbooks(spark, scratch, "Orders", SCHEMAS["social_orders"]).count() == 0
