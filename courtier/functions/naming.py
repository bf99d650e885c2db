"""Names of warehouse tables and columns.

Header cleaning runs inside the executor-side file decoders (one header per
file), so it is plain Python; table names are Spark expressions over listings.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtier.functions.text import _col

SUPPORTED_EXTENSIONS = (".csv", ".xlsx", ".xls", ".parquet")

_SEPARATORS = re.compile(r"[\s\-/]+")
_UNSAFE = re.compile(r"[^a-z0-9_]+")


def clean_header(raw) -> str:
    """Fold accents, strip, lower-case, '_' for separator runs, keep [a-z0-9_]."""
    text = "" if raw is None else str(raw)
    text = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    text = _SEPARATORS.sub("_", text.strip().lower())
    return _UNSAFE.sub("", text)


def clean_headers(raws) -> list[str]:
    """Clean a whole header: empty names become col_N, repeats get _2, _3."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for pos, raw in enumerate(raws, start=1):
        name = clean_header(raw) or f"col_{pos}"
        if name in seen:
            seen[name] += 1
            candidate = f"{name}_{seen[name]}"
            while candidate in seen:
                seen[name] += 1
                candidate = f"{name}_{seen[name]}"
            name = candidate
        seen.setdefault(name, 1)
        out.append(name)
    return out


def file_name(path) -> Column:
    """Last segment of a path or URI."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def extension(path) -> Column:
    """Lower-cased last extension with its dot, or empty text."""
    return F.lower(F.regexp_extract(file_name(path), r"(\.[^.]*)$", 1))


def file_stem(path) -> Column:
    """File name without its last extension, case kept."""
    name = file_name(path)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def sheet_table_name(stem, sheet) -> Column:
    """``stem__sheet`` in lower case; runs other than letters, digits, '_' become '_'."""
    cleaned = F.regexp_replace(_col(sheet), r"[^\p{L}\p{Nd}_]+", "_")
    cleaned = F.regexp_replace(cleaned, r"^_+|_+$", "")
    return F.lower(F.concat(_col(stem), F.lit("__"), cleaned))
