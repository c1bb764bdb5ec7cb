"""Workbook, archive and download readers on small files built by the tests (made-up content)."""

import io
import os
import zipfile

import pytest
from edulake.sources.fetch import DirectoryTransport, fetch_urls

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(sheet_name="DADOS", with_rels=True) -> bytes:
    shared = ["CODE", "NAME", "0123", "São Paulo"]
    sheet = (
        f"<worksheet {NS}><sheetData>"
        '<row r="1"><c r="A1" t="inlineStr"><is><t>preamble</t></is></c></row>'
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="inlineStr"><is><t>EXTRA</t></is></c></row>'
        '<row r="4"><c r="A4" t="s"><v>2</v></c><c r="B4" t="s"><v>3</v></c><c r="C4"><v>9</v></c></row>'
        '<row r="5"><c r="A5"><v>35</v></c></row>'
        '<row><c t="inlineStr"><is><t>77</t></is></c><c t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r></is></c></row>'
        '<row r="8"><c r="A8" t="inlineStr"><is><t>footer</t></is></c></row>'
        "</sheetData></worksheet>"
    )
    wb = (
        f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="OTHER" sheetId="1" r:id="rId2"/>'
        f'<sheet name="{sheet_name}" sheetId="2" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet9.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    sst = f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet9.xml", sheet)
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData/></worksheet>")
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def test_fetch_with_directory_transport(spark, scratch):
    os.makedirs(f"{scratch}/host.example/files", exist_ok=True)
    with open(f"{scratch}/host.example/files/a.zip", "wb") as f:
        f.write(b"PK-data")
    df = spark.createDataFrame([("https://host.example/files/a.zip",), ("https://host.example/missing.zip",), (None,)], "url string")
    got = {r.url: r for r in fetch_urls(df, "url", DirectoryTransport(scratch), partitions=2).collect()}
    assert got["https://host.example/files/a.zip"].content == b"PK-data" and got["https://host.example/files/a.zip"].status == 200
    assert got["https://host.example/missing.zip"].status == 404
    assert got[None].error == "no URL"
