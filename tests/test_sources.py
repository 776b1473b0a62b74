"""Sources and sinks by round trip: write a table in a format, read it back, compare."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmaflow.sources import archives, delimited, workbooks
from pharmaflow.sources.schemas import AE_ARCHIVE_LINES, VA_RX
from pharmaflow.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_csv_round_trip(spark, sf001, tmp_path):
    va = read_table(spark, sf001, "va_rx")
    delimited.write_delimited(va, str(tmp_path / "va"))
    back = delimited.read_delimited(spark, str(tmp_path / "va"), VA_RX)
    assert _same(va, back)


def test_dollar_delimited_with_index(spark, sf001, tmp_path):
    # An empty text field reads back as NULL, as empty fields of these files mean missing values.
    lines = read_table(spark, sf001, "ae_archive_lines").where(~F.col("line").contains("$"))
    df = lines.withColumn("row_index", F.col("line_no") * 1000).withColumn("line", F.nullif("line", F.lit("")))
    delimited.write_delimited(df, str(tmp_path / "d"), sep="$", index_col="row_index")
    schema = delimited.with_index_column(AE_ARCHIVE_LINES, "_c0")
    back = delimited.read_delimited(spark, str(tmp_path / "d"), schema, sep="$", index_col="row_index")
    assert _same(df.select(*back.columns), back)
    heads = delimited.distinct_headers(spark, str(tmp_path / "d")).collect()
    assert [h.header for h in heads] == ["row_index$archive$member$line_no$line"]


def test_archive_round_trip(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "ae_archive_lines.parquet")).to_pandas()
    folder = tmp_path / "zips"
    folder.mkdir()
    for archive, g in table.groupby("archive"):
        with zipfile.ZipFile(folder / archive, "w", zipfile.ZIP_DEFLATED) as z:
            for member, m in g.groupby("member"):
                z.writestr(member, "".join(line + "\n" for line in m.sort_values("line_no")["line"]))
    back = archives.archive_lines(spark, str(folder))
    assert _same(read_table(spark, sf001, "ae_archive_lines"), back)
    drug = archives.archive_lines(spark, str(folder), member_contains=("drug", "txt"))
    assert drug.select("member").distinct().count() == table[["archive"]].drop_duplicates().shape[0]
    members = archives.list_archive_members(spark, str(folder)).count()
    assert members == table[["archive", "member"]].drop_duplicates().shape[0]


def _xlsx(path, sheets):
    # A minimal workbook written by hand; the names and numbers are made up for the test.
    shared = []

    def sid(text):
        if text not in shared:
            shared.append(text)
        return shared.index(text)

    sheet_xml = {}
    for name, rows in sheets.items():
        out = []
        for r, values in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(values):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    cells.append(f'<c r="{ref}" t="s"><v>{sid(v)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml[name] = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                           f'<sheetData>{"".join(out)}</sheetData></worksheet>')
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    names = list(sheets)
    wb = (f'<workbook xmlns="{m}" xmlns:r="{r}"><sheets>'
          + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
          + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                      f'Type="{r}/worksheet"/>' for i in range(len(names))) + "</Relationships>")
    sst = f'<sst xmlns="{m}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", sheet_xml[n])
        z.writestr("xl/sharedStrings.xml", sst)


def test_workbook_sheets(spark, tmp_path):
    folder = tmp_path / "wb"
    folder.mkdir()
    _xlsx(folder / "extract.xlsx", {
        "HeightWeight": [["ID", "Age", "Height (cm)", "Weight (kg)"], [101, 61, 200.0, 140.0], [102, None, 180.5, 80.25]],
        "Contact Info": [["ID", "PhoneNo", "Address"], [101, "555-0100", "1 Elm St"]]})
    columns = {"weight (KG)": T.StructField("weight_kg", T.DoubleType()), "Id ": T.StructField("person_id", T.LongType()),
               "Age": T.StructField("age", T.IntegerType())}
    found = workbooks.read_sheet(spark, str(folder), "HeightWeight", columns).collect()
    assert sorted(map(tuple, found)) == [("extract.xlsx", 2, 140.0, 101, 61), ("extract.xlsx", 3, 80.25, 102, None)]
    contacts = workbooks.read_sheet(spark, str(folder), "Contact Info", {"Address": T.StructField("address", T.StringType())})
    assert contacts.collect()[0].address == "1 Elm St"
    workbooks.check_sheets(spark, str(folder), {"HeightWeight": ["ID", "age"], "Contact Info": ["phoneno"]})
    with pytest.raises(workbooks.WorkbookError, match="height"):
        workbooks.check_sheets(spark, str(folder), {"Contact Info": ["ID", "Height"]})
    with pytest.raises(workbooks.WorkbookError, match="extract.xlsx: id"):
        workbooks.check_sheets(spark, str(folder), {"Notes": ["ID"]})


def test_workbook_cells_of_every_kind(spark, tmp_path):
    # Rows and cells without references, formatted text, a formula's text, dates as days and as text, an error value.
    _xlsx(tmp_path / "w.xlsx", {"S": [["Day", "Text", "N"]]})
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rows = """<row><c t="inlineStr"><is><t>Day</t></is></c><c t="inlineStr"><is><t>Text</t></is></c><c t="inlineStr"><is><t>N</t></is></c></row>
        <row><c><v>44256</v></c><c t="inlineStr"><is><r><t>a </t></r><r><t>b</t></r><rPh><t>x</t></rPh></is></c><c><v>1.0E3</v></c></row>
        <row r="7"><c r="B7" t="str"><v>_x000D_</v></c><c><v>2.5</v></c></row>
        <row><c t="d"><v>2021-03-02</v></c><c t="inlineStr"><is><t></t></is></c><c t="e"><v>#N/A</v></c></row>"""
    with zipfile.ZipFile(tmp_path / "w.xlsx") as old, zipfile.ZipFile(tmp_path / "x.xlsx", "w") as new:
        for name in old.namelist():
            sheet = f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>'
            new.writestr(name, sheet if "sheet1" in name else old.read(name))
    columns = {"Day": T.StructField("day", T.DateType()), "Text": T.StructField("text", T.StringType()),
               "N": T.StructField("n", T.IntegerType())}
    found = workbooks.read_sheet(spark, str(tmp_path / "x.xlsx"), "S", columns).orderBy("row_no").collect()
    assert [tuple(r)[1:] for r in found] == [(2, dt.date(2021, 3, 1), "a b", 1000), (7, None, "\r", None), (8, dt.date(2021, 3, 2), "", None)]


def test_text_with_crlf_line_ends(spark, tmp_path):
    (tmp_path / "w.csv").write_bytes(b'n,a\r\n1,"x, y"\r\n2,\r\n')
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("a", T.StringType())])
    back = delimited.read_delimited(spark, str(tmp_path / "w.csv"), schema, line_breaks=False)
    assert sorted(map(tuple, back.collect())) == [(1, "x, y"), (2, None)]


def test_headerless_text_keeps_any_value(spark, tmp_path):
    rows = [(1, "a\r\nb", None), (2, "", " x "), (3, '"', "\\"), (None, None, "é,$")]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    delimited.write_delimited(df, str(tmp_path / "t"), sep="$", header=False)
    back = delimited.read_delimited(spark, str(tmp_path / "t"), df.schema, sep="$", header=False)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_landed_archives_feed_the_jobs(spark, sf001, tmp_path):
    from pharmaflow.plans import adverse_events

    table = pq.read_table(os.path.join(sf001, "ae_archive_lines.parquet")).to_pandas()
    folder = tmp_path / "zips"
    folder.mkdir()
    for archive, g in table.groupby("archive"):
        with zipfile.ZipFile(folder / archive, "w", zipfile.ZIP_DEFLATED) as z:
            for member, m in g.groupby("member"):
                z.writestr(member, "".join(line + "\n" for line in m.sort_values("line_no")["line"]))
    landed = tmp_path / "landed"
    archives.land_archive_lines(spark, str(folder), str(landed / "ae_archive_lines"))
    direct = adverse_events.quarter_row_counts(spark, sf001)
    via_zips = adverse_events.quarter_row_counts(spark, str(landed))
    assert _same(direct, via_zips)
