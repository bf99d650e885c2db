"""Landing decoders and the ingest, on files built by the tests."""

import os
import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from courtier.functions.naming import clean_headers
from courtier.sources.decoders import decode_tables, number_text

LANDING_SCHEMA = ("file_id bigint, origin string, path string, size_bytes bigint, modified_at timestamp_ntz, "
                  "content binary")


def xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal workbook with inline strings and numbers."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"<sheets>{names}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>")
        for i, rows in enumerate(sheets.values()):
            body = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, str):
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/'
                       f'spreadsheetml/2006/main"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def parquet_bytes(table: dict) -> bytes:
    buf = io.BytesIO()
    pq.write_table(pa.table(table), buf)
    return buf.getvalue()


def test_csv_quotes_newlines_and_missing_tokens():
    # A made-up export: doubled quotes, an embedded comma and line break, NA in a numeric column.
    text = '\ufeffId,Note,Fee\r\nA,"he said ""hi"", then\nleft",NA\r\n\r\nB,,12\r\nC\r\n'
    [(sheet, pos, headers, rows)] = decode_tables("csv", text.encode())
    assert (sheet, pos, headers) == (None, None, ["Id", "Note", "Fee"])
    assert clean_headers(headers) == ["id", "note", "fee"]
    assert dict(rows) == {0: ["A", 'he said "hi", then\nleft', None], 1: ["B", None, "12"], 2: ["C", None, None]}


def test_xlsx_sheets_and_numbers():
    content = xlsx({"2024 T1": [["Mois", "Objectif CA", None], ["2024-01", 1200, "x"], ["2024-02", 12.5, None]],
                    "Agents": [["ID"]]})
    tables = decode_tables("xlsx", content)
    assert [(t[0], t[1], t[2]) for t in tables] == [("2024 T1", 0, ["Mois", "Objectif CA", None]), ("Agents", 1, ["ID"])]
    assert clean_headers(tables[0][2]) == ["mois", "objectif_ca", "col_3"]
    assert dict(tables[0][3]) == {0: ["2024-01", "1200", "x"], 1: ["2024-02", "12.5", None]}
    assert dict(tables[1][3]) == {}


def test_formatted_cells_without_a_value_add_no_column():
    book = io.BytesIO(xlsx({"S": [["A", 7], ["x", 8]]}))
    with zipfile.ZipFile(book) as z:
        files = {n: z.read(n).replace(b"<v>7</v>", b"").replace(b"<v>8</v>", b"") for n in z.namelist()}
    emptied = io.BytesIO()
    with zipfile.ZipFile(emptied, "w") as z:
        for name, body in files.items():
            z.writestr(name, body)
    [(_, _, headers, rows)] = decode_tables("xlsx", emptied.getvalue())
    assert headers == ["A"] and dict(rows) == {0: ["x"]}


def test_parquet_values_as_text():
    [(_, _, headers, rows)] = decode_tables("parquet", parquet_bytes({"A b": ["NA", None], "n": [1, 2]}))
    assert headers == ["A b", "n"]
    assert dict(rows) == {0: ["NA", "1"], 1: [None, "2"]}


def landing_df(spark, files):
    import datetime as dt
    rows = [(i, origin, path, len(content), dt.datetime(2024, 1, 1), content)
            for i, (origin, path, content) in enumerate(files)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_numbers_as_plain_text():
    assert [number_text(v) for v in ("0.00001", "1e17", "12345678.5", "-2.50", "1200", "0")] == [
        "0.00001", "100000000000000000", "12345678.5", "-2.5", "1200", "0"]


def test_stored_nan_is_not_missing():
    [(_, _, headers, rows)] = decode_tables("parquet", parquet_bytes({"x": pa.array([1.5, float("nan"), None])}))
    assert (headers, dict(rows)) == (["x"], {0: ["1.5"], 1: ["NaN"], 2: [None]})
