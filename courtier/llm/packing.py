"""Packing tokenised documents into training sequences of a fixed length.

Every task packs its own documents by best fit.  Sequences that are full, or so
nearly that nothing useful fits, are final; the underfull ones become items
themselves and meet those of other tasks in further rounds, over ever fewer
tasks.
"""

from __future__ import annotations

import base64
import json
import math
import os
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.llm.tables import documents, staged
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

#: Pieces that a task packs at once; it bounds a task's memory.
ITEMS_AT_ONCE = 200_000
#: Underfull sequences that one task of a later round takes.
ITEMS_PER_TASK = 50_000
#: White space other than blank and line feed.
RARE_SPACE = "\t\x0b\x0c\r\x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""


def encoder(ranks_path: str, added_tokens: bool = True):
    """A function from text to token ids, for a byte-level BPE vocabulary in a rank file.

    The vocabulary's added tokens, such as ``<|endoftext|>``, are listed in the JSON file
    of the same name beside it; where a text spells one out, it gets that token's id, or with
    ``added_tokens=False`` is ordinary text.

    A run of white space leaves its last character to the word behind it.  The
    pattern for that rule takes a slow matcher, so texts without such runs are
    split by an equal pattern that does without it.  The slow matcher gives up on runs of
    about a million characters; such texts go to a slower tokenizer for the same vocabulary.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    described = os.path.splitext(ranks_path)[0] + ".json"
    with open(described, encoding="utf-8") as lines:
        added = {token["content"]: token["id"] for token in json.load(lines)["added_tokens"] if added_tokens}
    plain, runs = (tiktoken.Encoding("bpe", pat_str=SPLIT + end, mergeable_ranks=ranks, special_tokens=added)
                   for end in (r"|\s+", r"|\s+(?!\S)|\s+"))

    def encode(text: str) -> list[int]:
        spaced = (any(pair in text for pair in ("  ", "\n\n", " \n", "\n ")) or any(c in text for c in RARE_SPACE))
        try:
            return (runs if spaced else plain).encode(text, allowed_special="all", disallowed_special=())
        except ValueError:
            patient = Tokenizer.from_file(described)
            patient.encode_special_tokens = not added_tokens
            return patient.encode(text, add_special_tokens=False).ids

    return encode


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items, by index, of each sequence: longest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a sequence has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[item]
        if fitting := open_rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if room > need:
            by_room[room - need].append(at)
            open_rooms |= 1 << (room - need)
    return bins


def cut(ids: array, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of each piece: whole sequences, with what is left over in front."""
    start, length = 0, (len(ids) - 1) % capacity + 1
    while start < len(ids):
        yield start, length
        start, length = start + length, capacity


def sequences_type(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("sequence_id", pa.int64()), ("used", pa.int32()), ("doc_id", pa.list_(id_type)),
                      ("piece", pa.list_(pa.int32())), ("start", pa.list_(pa.int64())),
                      ("length", pa.list_(pa.int64())), ("ids_crc32", pa.list_(pa.int64()))])


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, slack: int = 4,
                   text: str = "text", id_col: str = "doc_id", items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Place of every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null text counts as empty.  Only
    documents longer than ``capacity`` are cut.  Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are packed as
    often as they occur; null ids stay null; an empty table gives no rows.

    Sequences with at most ``slack`` free places count as full at once.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    id_kind = dict(rows.dtypes)["doc_id"]
    kind = (f"sequence_id long, used int, doc_id array<{id_kind}>, piece array<int>, start array<long>, "
            "length array<long>, ids_crc32 array<long>")

    def sequences(items: list[tuple], level: int, made: int, schema: pa.Schema) -> pa.RecordBatch:
        """Pack items (tokens used, then a list for each column) and number the sequences across all tasks."""
        columns: list[list] = [[] for _ in schema]
        first = (level << 56) + (TaskContext.get().partitionId() << 32) + made
        for number, members in enumerate(best_fit([i[0] for i in items], capacity)):
            columns[0].append(first + number)
            columns[1].append(sum(items[m][0] for m in members))
            for k in range(1, 6):
                columns[k + 1].append([x for m in members for x in items[m][k]])
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, items, made, schema = encoder(ranks_path), [], 0, None
        for batch in batches:
            schema = schema or sequences_type(batch.schema.field(0).type)
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = array("I", encode(body.as_py()))
                ids.append(end_id)
                view = memoryview(ids)
                items += [(length, [doc], [piece], [start], [length], [zlib.crc32(view[start:start + length])])
                          for piece, (start, length) in enumerate(cut(ids, capacity))]
                if len(items) >= ITEMS_AT_ONCE:
                    yield (out := sequences(items, 0, made, schema))
                    items, made = [], made + len(out)
        if items:
            yield sequences(items, 0, made, schema)

    def repacked(level: int):
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, schema = [], None
            for batch in batches:
                schema = schema or batch.schema
                items += list(zip(*(c.to_pylist() for c in batch.columns[1:])))
            if items:
                yield sequences(items, level, 0, sequences_type(schema.field(2).type.value_type))
        return packed

    packed = staged(rows.mapInArrow(tokenised, kind), "packed-0")
    final, level, underfull = [], 0, packed.filter(F.col("used") < capacity - slack)
    left = underfull.count()
    while left > 1:
        final.append(packed.filter(F.col("used") >= capacity - slack))
        level, tasks, before = level + 1, math.ceil(left / items_per_task), left
        packed = staged(underfull.repartition(tasks).mapInArrow(repacked(level), kind), f"packed-{level}")
        underfull = packed.filter(F.col("used") < capacity - slack)
        left = underfull.count()
        # Done once all underfull sequences have met, or when meeting others no longer helps.
        if tasks == 1 or packed.count() > 0.99 * before:
            break
    every = reduce(DataFrame.unionAll, [*final, packed])
    ends = F.transform("length", lambda _, i: F.aggregate(F.slice("length", 1, i), F.lit(0).cast("long"), lambda a, b: a + b))
    pieces = F.arrays_zip("doc_id", "piece", "start", "length", "ids_crc32", ends.alias("offset"))
    return every.select("sequence_id", F.explode(pieces).alias("p")).select(
        "p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")


def vocabulary(folder: str | None = None) -> str:
    """Rank file of the 50k byte-level vocabulary in ``folder``, its JSON file beside it; by default that which TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, data_dir), vocabulary())
