"""Secrets in texts: known patterns, and strings that look drawn at random.

Known patterns are assignments to secret-like names, access key ids and long
hexadecimal runs.  Any other long string is read in the encoding its characters
suggest and put through tests of randomness; what the tests can't tell from
random characters is reported too.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.llm.tables import documents, staged
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

ASSIGN = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "random"]
#: Other strings worth testing, and the encodings they may be in, narrowest first.
LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ENCODINGS = ["0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"]
#: Share of random strings among those discarded as ordinary, at most.
FALSE_DISCOVERIES = 0.01
#: p-values are compared in steps of a quarter of a power of ten, down to 1e-30.
STEPS = 120


def encoding_of(string: str) -> str | None:
    """The narrowest encoding that has all characters; None without both letters and digits."""
    used = set(string)
    if not any(c.isdigit() for c in used) or not any(c.isalpha() for c in used):
        return None
    return next((e for e in ENCODINGS if used <= set(e)), None)


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def chi_squared_tail(x: float, freedom: int) -> float:
    """P(chi-squared > x), by Wilson and Hilferty's cube root."""
    spread = 2 / (9 * freedom)
    return normal_tail(((x / freedom) ** (1 / 3) - (1 - spread)) / math.sqrt(spread))


def randomness(string: str, encoding: str) -> float:
    """p-value for characters drawn evenly and independently from ``encoding``.

    Joins, by Fisher's method, a chi-squared test of evenness over equal parts of
    the encoding, a test of the number of runs above and below its middle, and one
    of the correlation between neighbours.
    """
    place, n, k = {c: i for i, c in enumerate(encoding)}, len(string), len(encoding)
    values = [place[c] for c in string]
    parts = max(2, min(16, n // 5))
    counts, expected = [0] * parts, [0.0] * parts
    for v in values:
        counts[v * parts // k] += 1
    for v in range(k):
        expected[v * parts // k] += n / k
    even = chi_squared_tail(sum((c - e) ** 2 / e for c, e in zip(counts, expected)), parts - 1)

    high = [2 * v >= k for v in values]
    changes = sum(a != b for a, b in zip(high, high[1:]))
    runs = 2 * normal_tail(abs(changes - (n - 1) / 2) / math.sqrt((n - 1) / 4))

    middle, spread = (k - 1) / 2, (k * k - 1) / 12
    follow = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:])) / spread
    serial = 2 * normal_tail(abs(follow) / math.sqrt(n - 1))
    return chi_squared_tail(-2 * sum(math.log(max(p, 1e-300)) for p in (even, runs, serial)), 6)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every known pattern, kinds by their place in KINDS."""
    return sorted([(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[1]) >= 12]
                  + [(m.start(), 1, m.end()) for m in re.finditer(ACCESS, text)]
                  + [(m.start(), 2, m.end()) for m in re.finditer(HEX, text)])


def length_band(length: int) -> int:
    """Strings are compared with those of about their length: the tests see more in longer ones."""
    return min(12, int(2 * math.log2(length)))


def ordinary_below(counts: dict[int, int], rate: float = FALSE_DISCOVERIES) -> int:
    """Benjamini and Hochberg's cut for one length band, from counts per step of -log10 p: steps from it on are ordinary."""
    total, passed, cut = sum(counts.values()), 0, STEPS + 1
    for step in sorted(counts, reverse=True):
        passed += counts[step]
        if 10 ** (-step / 4) <= rate * passed / total:
            cut = step
    return cut


def find_secrets(docs: DataFrame, text: str = "text", id_col: str = "doc_id", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets in every whole text.

    Returns, per row: ``doc_id`` and ``found``, an array of (start, kind, end) by
    start, then kind; places count characters from 0, ends are exclusive.  Kinds 0
    to 2 are the known patterns; 3 are other strings that pass as random.  A string
    counts as ordinary if the tests reject randomness, at a false discovery rate of
    ``rate`` among all strings of about its length.  Null texts count as empty.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
        tested = pa.struct([*span, pa.field("band", pa.int32()), pa.field("step", pa.int32())])
        for batch in batches:
            known, other = [], []
            for value in batch.column(1):
                body = value.as_py()
                spans, more = known_spans(body), []
                for m in re.finditer(LONG, body):
                    if (encoding := encoding_of(m[0])) and not any(a < m.end() and m.start() < b for a, _, b in spans):
                        p = randomness(m[0], encoding)
                        more.append((m.start(), 3, m.end(), length_band(len(m[0])),
                                     min(STEPS, int(-4 * math.log10(max(p, 1e-40))))))
                known.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
                other.append([dict(zip(("start", "kind", "end", "band", "step"), s)) for s in more])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, pa.list_(span)), pa.array(other, pa.list_(tested))],
                                             ["doc_id", "known", "other"])

    kind = dict(rows.dtypes)["doc_id"]
    span = "start: long, kind: int, end: long"
    read = staged(rows.mapInArrow(searched, f"doc_id {kind}, known array<struct<{span}>>, "
                                            f"other array<struct<{span}, band: int, step: int>>"), "secret-spans")
    bands: dict[int, dict[int, int]] = {}
    for r in read.select(F.inline("other")).groupBy("band", "step").count().collect():  # a few hundred rows at most
        bands.setdefault(r["band"], {})[r["step"]] = r["count"]
    cuts = F.create_map(*[F.lit(x) for band, counts in bands.items() for x in (band, ordinary_below(counts, rate))],
                        F.lit(-1), F.lit(0))
    passing = F.transform(F.filter("other", lambda s: s["step"] < cuts[s["band"]]),
                          lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return read.select("doc_id", F.sort_array(F.concat("known", passing)).alias("found"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, counted and listed as kind:start:end."""
    def count(kind: int):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
