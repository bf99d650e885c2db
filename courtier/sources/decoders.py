"""Per-file decoders run inside Spark tasks.

Each landing file is one row holding its bytes, or the place to read them from.  A file is the unit of work:
CSV records may span lines inside quotes and workbooks are zip archives, so a
file cannot be split; files are spread over tasks instead.  A decoder returns
its tables as ``(sheet, sheet_pos, headers, rows)``; the partition functions
turn them into either

* row records (``ROW_SCHEMA``): ``row_idx = -1`` holds the raw headers in
  ``values`` and the cleaned names in ``names``, ``row_idx >= 0`` one data
  row each, ``row_idx = -2`` an unreadable file (``values[0]`` is the
  reason); or
* cell records (``CELL_SCHEMA``): one per data row and header column.
"""

from __future__ import annotations

import csv
import io
import itertools
import math
import re
import sys
import zipfile
from decimal import Decimal
from xml.etree import ElementTree

from courtier.functions import naming
from courtier.functions.naming import clean_headers
from courtier.sources.executor_code import ship_by_value

ROW_SCHEMA = ("file_id long, sheet string, sheet_pos int, row_idx long, values array<string>, "
              "names array<string>")
CELL_SCHEMA = ("file_id long, sheet string, sheet_pos int, row_idx long, col_idx int, "
               "header string, value string")
HEADER_ROW = -1
ERROR_ROW = -2

# Field texts that a CSV export uses for a missing value.
MISSING_TOKENS = frozenset([
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
])


def opened(path: str):
    """The stored file at a path or URI, as a binary stream."""
    from urllib.parse import quote

    from pyarrow.fs import FileSystem

    store, name = FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", path), safe=":/@"))
    return store.open_input_file(name)


def stream(content: bytes | str):
    """A file's bytes as a stream, from memory or, for a path, from where they are stored."""
    return opened(content) if isinstance(content, str) else io.BytesIO(content)


def decode_csv(content: bytes | str):
    """The one table of a CSV file: header first, quotes and missing tokens honoured.

    The file is read through once to be sure that all of it can be read, then
    again row by row, so at most its bytes are held, whatever its size.
    """
    csv.field_size_limit(2 ** 31 - 1)

    def records():
        return filter(None, csv.reader(io.TextIOWrapper(stream(content), "utf-8-sig", newline="")))

    headers = next(records(), None)
    if headers is None:
        return []
    width = len(headers)
    for _ in records():
        pass

    def rows():
        for rec in itertools.islice(records(), 1, None):
            rec = rec[:width] + [None] * (width - len(rec))
            yield [None if v is None or v in MISSING_TOKENS else v for v in rec]

    return [(None, None, headers, rows())]


def number_text(v) -> str:
    """Shortest decimal text of a number, without exponent; whole values without a fraction."""
    x = float(v)
    if not math.isfinite(x):
        return repr(x)
    text = format(Decimal(repr(x)), "f")
    return (text[:-2] if text.endswith(".0") else text) if x else "0"


_CELL_REF = re.compile(r"^([A-Za-z]+)")


def _column_index(ref: str | None, fallback: int) -> int:
    m = _CELL_REF.match(ref or "")
    if not m:
        return fallback
    idx = 0
    for ch in m.group(1).upper():
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter() if _local(t.tag) == "t")


def _sheet_rows(xml_bytes: bytes, shared: list[str]):
    """(row number, {col: text}) for each row element of a worksheet."""
    rows = []
    for _, row in ElementTree.iterparse(io.BytesIO(xml_bytes), events=("end",)):
        if _local(row.tag) != "row":
            continue
        cells, last = {}, -1
        for c in row:
            if _local(c.tag) != "c":
                continue
            col = _column_index(c.get("r"), last + 1)
            last = col
            kind = c.get("t", "n")
            v = next((x for x in c if _local(x.tag) == "v"), None)
            if kind == "inlineStr":
                is_ = next((x for x in c if _local(x.tag) == "is"), None)
                value = _text_of(is_) if is_ is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text.strip() == "1" else "FALSE"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = number_text(v.text)
            if value is not None:  # cells that only carry a format hold nothing
                cells[col] = value
        rows.append((int(row.get("r")) if row.get("r") else (rows[-1][0] + 1 if rows else 1), cells))
        row.clear()
    return rows


def decode_xlsx(content: bytes | str):
    """Records of every sheet of a workbook, in workbook order; first row is the header."""
    z = zipfile.ZipFile(stream(content))
    names = set(z.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root if _local(si.tag) == "si"]
    rels = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")):
            target = rel.get("Target", "")
            target = target.lstrip("/") if target.startswith("/") else "xl/" + target
            rels[rel.get("Id")] = target
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = [s for s in workbook.iter() if _local(s.tag) == "sheet"]
    out = []
    for pos, sheet in enumerate(sheets):
        rid = next((v for k, v in sheet.attrib.items() if _local(k) == "id"), None)
        path = rels.get(rid, f"xl/worksheets/sheet{pos + 1}.xml")
        if path not in names:
            continue
        rows = _sheet_rows(z.read(path), shared)
        if not rows:
            continue
        header_r, header_cells = rows[0]
        width = max([c + 1 for _, cells in rows for c in cells] or [0])
        headers = [header_cells.get(i) for i in range(width)]
        body = {r - header_r - 1: [cells.get(i) for i in range(width)] for r, cells in rows[1:]}
        out.append((sheet.get("name"), pos, headers, body))
    return out


def value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else number_text(v)
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return str(v)


def decode_parquet(content: bytes | str):
    """The one table of a Parquet file: stored column names, values as text."""
    import pyarrow.parquet as pq

    table = pq.read_table(stream(content))
    columns = [[value_text(v) for v in table.column(i).to_pylist()] for i in range(table.num_columns)]
    return [(None, None, list(table.column_names), [list(r) for r in zip(*columns)] if columns else [])]


DECODERS = {"csv": decode_csv, "xlsx": decode_xlsx, "parquet": decode_parquet}


def decode_tables(kind: str, content: bytes | str):
    """(sheet, sheet_pos, headers, rows) for each table of a file; rows yields (row_idx, values)."""
    return [(sheet, pos, headers, iter(rows.items()) if isinstance(rows, dict) else enumerate(rows))
            for sheet, pos, headers, rows in DECODERS[kind](content)]


def _files(batches):
    for pdf in batches:
        for file_id, kind, content, place in zip(pdf["file_id"], pdf["kind"], pdf["content"], pdf["read_at"]):
            try:
                if content is None and place is None:
                    raise ValueError("its contents can't be read")
                yield int(file_id), decode_tables(kind, place if content is None else bytes(content)), None
            except Exception as exc:  # an unreadable file is reported, not fatal
                yield int(file_id), None, f"{type(exc).__name__}: {exc}"


def frames(records, columns, dtypes, chunk=10_000):
    """Frames of at most ``chunk`` records, taken one after the other from an iterator."""
    import pandas as pd

    while part := list(itertools.islice(records, chunk)):
        yield pd.DataFrame.from_records(part, columns=columns).astype(dtypes)


def rows_partition(batches):
    """mapInPandas body: (file_id, kind, content, read_at) to row records."""
    columns = ["file_id", "sheet", "sheet_pos", "row_idx", "values", "names"]
    dtypes = {"file_id": "int64", "row_idx": "int64", "sheet_pos": "Int32"}

    def records():
        for file_id, tables, error in _files(batches):
            if error is not None:
                yield file_id, None, None, ERROR_ROW, [error], None
                continue
            for sheet, pos, headers, rows in tables:
                yield file_id, sheet, pos, HEADER_ROW, headers, clean_headers(headers)
                for r, values in rows:
                    yield file_id, sheet, pos, r, values, None

    yield from frames(records(), columns, dtypes)


def headers_partition(batches):
    """mapInPandas body: (file_id, kind, content, read_at) to the header records alone."""
    columns = ["file_id", "sheet", "sheet_pos", "row_idx", "values", "names"]
    dtypes = {"file_id": "int64", "row_idx": "int64", "sheet_pos": "Int32"}
    yield from frames(((file_id, sheet, pos, HEADER_ROW, headers, clean_headers(headers))
                        for file_id, tables, _ in _files(batches) for sheet, pos, headers, _ in tables or ()), columns, dtypes)


def cells_partition(batches):
    """mapInPandas body: (file_id, kind, content, read_at) to cell records of the data rows."""
    columns = ["file_id", "sheet", "sheet_pos", "row_idx", "col_idx", "header", "value"]
    dtypes = {"file_id": "int64", "row_idx": "int64", "sheet_pos": "Int32", "col_idx": "int32"}
    yield from frames(((file_id, sheet, pos, r, i, h, v)
                        for file_id, tables, _ in _files(batches) for sheet, pos, headers, rows in tables or ()
                        for r, values in rows for i, (h, v) in enumerate(zip(headers, values))), columns, dtypes)


ship_by_value(sys.modules[__name__], naming)
