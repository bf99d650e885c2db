"""Which tokens of two vocabularies stand for the same text, and how often across a corpus.

Both tokenizers' tokens are laid over a text's bytes; tokens that overlap are
linked.  Links are counted per pair of token ids: a perfect hash numbers the
distinct pairs without gaps, tasks add up plain arrays of counts, and the arrays are
summed as a tree.  A second pass over the texts looks the counts up.

No token of either vocabulary reaches over a blank that stands behind another
character, so the different words of some texts are aligned, each only once.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.llm.packing import encoder, vocabulary
from courtier.llm.tables import documents, staged
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

#: Texts whose words are aligned together, in bytes; a longer text comes alone.
TEXT_AT_ONCE = 5_000_000
#: Words that are encoded together.
WORDS_IN_LINE = 500
#: Distinct pairs that are numbered, and sent to all workers, at once.
PAIRS_AT_ONCE = 8_000_000
#: Numbers in one slice of an array of counts, and arrays that are summed at once.
SLICE, FAN_IN = 1 << 16, 16
#: One pair of ids as one number: the first vocabulary's id times this, plus the second's.
SECOND_IDS = 1 << 24

#: A blank with other characters than white space on both sides, and signs that a text may have different ones.
LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")
BESIDE_BLANK = "  ", " \n", "\n ", " \t", "\t "
RARE_SPACE = re.compile(r"[^\S \n\t]")

U = np.uint64


@dataclass
class Aligned:
    """The different words of some texts, each with its tokens, links and groups.

    ``texts`` has the words of each text by number, None if one of them can't be spelled.
    A word's groups are written as ``a1,a2|b1;a3|b2;``, ids of the first vocabulary in front.
    """

    texts: list[np.ndarray | None]
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray
    word_of_pair: np.ndarray
    groups: list[str]


class Aligner:
    """Two vocabularies for the same texts."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import base64

        import sentencepiece

        self.encode = encoder(ranks_path, added_tokens=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        with open(ranks_path, "rb") as lines:
            self.bytes_a = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode()
                        for n in names]
        self.length_a = np.array([len(self.bytes_a[i]) for i in range(len(self.bytes_a))])
        self.length_b = np.array(list(map(len, self.bytes_b)))
        self.said = np.array([f"{i}{end}" for ends, ids in ((",|", self.bytes_a), (",;", self.bytes_b))
                              for end in ends for i in range(len(ids))], object)
        self.by_word = not any("▁" in n.lstrip("▁") for n in names)

    def words(self, text: str) -> list[str]:
        """Stretches that can be encoded apart: the text without the blanks between two other characters."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        uneven = text[0].isspace() or text[-1].isspace() or any(pair in text for pair in BESIDE_BLANK) or RARE_SPACE.search(text)
        return LONE_BLANK.split(text) if uneven else text.split(" ")

    def align(self, texts: list[str], with_groups: bool) -> Aligned:
        own = [self.words(text) for text in texts]
        every = [w for words in own for w in words]
        words, a, b, wrong = self.spell(list(dict.fromkeys(every)))
        number = dict(zip(words, range(len(words))))
        held = np.split(np.fromiter(map(number.__getitem__, every), np.int64, len(every)), np.cumsum([len(w) for w in own])[:-1])
        if wrong:
            unspelled = [number[w] for w in wrong]
            held = [None if np.isin(words_of_text, unspelled).any() else words_of_text for words_of_text in held]
        flat_a, flat_b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.length_a[flat_a]), np.cumsum(self.length_b[flat_b])
        ends_of_words = np.cumsum([0 if w in wrong else len(w.encode()) + 1 for w in words], dtype=np.int64)
        # For each byte, whether a token of either vocabulary ends there, and how many have ended so far.
        is_end_a, is_end_b = np.zeros((2, int(ends_of_words[-1] if words else 0) + 1), bool)
        is_end_a[ends_a] = is_end_b[ends_b] = True
        so_far_a, so_far_b, links, groups = (np.cumsum(x) for x in (is_end_a, is_end_b, is_end_a | is_end_b, is_end_a & is_end_b))
        # Between two neighbouring ends, of either vocabulary, lies exactly one link.
        ends = np.flatnonzero(is_end_a | is_end_b)
        pairs = flat_a[so_far_a[ends - 1]] * SECOND_IDS + flat_b[so_far_b[ends - 1]]
        n_a, n_b, n_links, n_groups = (np.diff(x[ends_of_words], prepend=0) for x in (so_far_a, so_far_b, links, groups))
        said = []
        if with_groups:
            # Each group has its first tokens, then its second ones; the last token of either kind ends with another mark.
            both = np.flatnonzero(is_end_a & is_end_b)
            before_a, before_b = np.append(0, so_far_a[both]), np.append(0, so_far_b[both])
            order = np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + before_b[groups[ends_a - 1]]] = flat_a + is_end_b[ends_a] * len(self.bytes_a)
            order[np.arange(len(b)) + before_a[groups[ends_b - 1] + 1]] = flat_b + is_end_a[ends_b] * len(self.bytes_b) + 2 * len(self.bytes_a)
            parts, edges = self.said[order].tolist(), [0, *np.cumsum(n_a + n_b).tolist()]
            said = ["".join(parts[i:j]) for i, j in zip(edges, edges[1:])]
        return Aligned(held, n_a, n_b, n_groups, pairs, np.repeat(np.arange(len(words)), n_links), said)

    def spell(self, words: list[str]) -> tuple[list[str], list[int], list[int], set[str]]:
        """The words in a new order, the tokens of both vocabularies for all of them, and words without tokens.

        Words are encoded by the line, those with white space at an end alone.
        """
        inner = [w for w in words if not (w[0].isspace() or w[-1].isspace())]
        lines = [inner[i:i + WORDS_IN_LINE] for i in range(0, len(inner), WORDS_IN_LINE)]
        lines += [[w] for w in words if w[0].isspace() or w[-1].isspace()]
        ordered, a, b, wrong = [], [], [], set()
        while lines:
            again = []
            said = [" ".join(line) for line in lines]
            for line, text, own_b in zip(lines, said, self.pieces.encode(said, num_threads=1)):
                whole, own_a = (" " + text).encode(), self.encode(" " + text)
                if b"".join(map(self.bytes_a.__getitem__, own_a)) == whole == b"".join(map(self.bytes_b.__getitem__, own_b)):
                    a += own_a
                    b += own_b
                elif len(line) > 1:
                    again += [[w] for w in line]
                    continue
                else:
                    wrong.add(line[0])
                ordered += line
            lines = again
        return ordered, a, b, wrong


def by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of some rows at a time."""
    for batch in batches:
        lengths = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // TEXT_AT_ONCE
        edges = [*np.flatnonzero(np.diff(lengths, prepend=-1)), len(batch)]
        for low, high in zip(edges, edges[1:]):
            yield batch.column(0)[low:high], batch.column(1)[low:high].to_pylist()


class PerfectHash:
    """Numbers 0 to n - 1 for n distinct keys.

    At each level, keys that hash to a place of their own set its bit and are done; the
    others go on to the next.  A key's number is that of the set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.cumsum(sizes) - sizes
        self.before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys.astype(U) + U((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
        return (((x ^ (x >> U(31))) >> U(32)) * U(size) >> U(32)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = cls.place(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(U))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, U), *levels]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; keys outside those it was built for get any number, or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts.tolist(), self.sizes.tolist())):
            at = self.place(keys[left], level, size) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(U)
            here = (word >> bit) & U(1) == 1
            found[left[here]] = (self.before[at >> 6] + np.bitwise_count(word & ((U(1) << bit) - U(1))))[here]
            left = left[~here]
        return found


def checked_numbers(index: PerfectHash, keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Number of each wanted key, -1 for those that ``keys``, by number, doesn't hold."""
    numbers = index.numbers(wanted)
    return np.where((numbers >= 0) & (keys[numbers] == wanted), numbers, -1) if len(keys) else np.full(len(wanted), -1)


def linked_pairs(rows: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """(pair, n): how often the texts hold each pair linked, a row for each task that found it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pairs, sums = Aligner(ranks_path, pieces_path), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, texts in by_size(batches):
            found = aligner.align(texts, with_groups=False)
            spelled = [np.zeros(0, np.int64), *(words for words in found.texts if words is not None)]
            times = np.bincount(np.concatenate(spelled), minlength=len(found.n_a))
            pairs, at = np.unique(np.append(pairs, found.pairs), return_inverse=True)
            sums = np.bincount(at, np.append(sums, times[found.word_of_pair]), len(pairs)).astype(np.int64)
        some = sums > 0  # words of texts that can't be spelled are no links
        yield pa.RecordBatch.from_arrays([pa.array(pairs[some]), pa.array(sums[some])], ["pair", "n"])

    return staged(rows.mapInArrow(counted, "pair long, n long"), "linked-pairs")


def summed(spark: SparkSession, pairs: DataFrame, index: tuple, n_keys: int) -> np.ndarray:
    """Counts by number: each task fills an array of its own, and the arrays are added up as a tree."""
    shared = spark.sparkContext.broadcast(index)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, bits, keys = shared.value
        hashed, counts = PerfectHash(sizes, bits), np.zeros(n_keys, np.int64)
        for batch in batches:
            at = checked_numbers(hashed, keys, batch.column(0).to_numpy())
            np.add.at(counts, at[at >= 0], batch.column(1).to_numpy()[at >= 0])
        task = TaskContext.get().partitionId()
        for number in range(0, n_keys, SLICE):
            yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([number]), pa.array([counts[number:number + SLICE].tobytes()])],
                                             ["task", "first", "counts"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts"))
        return pa.table({"task": table.column("task")[:1], "first": table.column("first")[:1], "counts": pa.array([total.tobytes()])})

    # No more arrays than take up the room of the counts that go into them.
    arrays = pairs.count() // max(1, n_keys) + 1
    kind = "task long, first long, counts binary"
    held = pairs.repartition(arrays).mapInArrow(filled, kind)
    while arrays > 1:
        held = held.withColumn("task", F.floor(F.col("task") / FAN_IN)).groupBy("task", "first").applyInArrow(added, kind)
        arrays = -(-arrays // FAN_IN)
    slices = {r.first: np.frombuffer(r.counts, np.int64) for r in held.select(F.col("first"), "counts").collect()}
    return np.concatenate([np.zeros(0, np.int64), *(slices[i] for i in sorted(slices))])


def align_vocabularies(docs: DataFrame, ranks_path: str, pieces_path: str, text: str = "text", id_col: str = "doc_id",
                       pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How each text's tokens of two vocabularies are linked, beside the whole corpus.

    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups`` (the least stretches that both
    vocabularies cut the text into), ``n_links`` (overlapping tokens), ``n_best`` (links as
    frequent in the corpus as any of their second token), ``count_sum`` (over
    the links, how often the corpus holds them) and ``groups`` (SHA-256 of the groups' ids).
    Null and empty texts, and texts that one of the vocabularies can't spell, have no
    tokens and an empty ``groups``.  Repeated rows count each time.

    The number of distinct pairs has a limit in the vocabularies, not in the corpus.  Should there
    be more than ``pairs_at_once``, they are looked up in parts, by second token.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    found = linked_pairs(rows, ranks_path, pieces_path)
    parts = found.select("pair").distinct().count() // pairs_at_once + 1
    part = F.pmod(F.xxhash64(F.col("pair") % SECOND_IDS), F.lit(parts))
    looked_up = [with_counts(spark, rows, found.filter(part == i), ranks_path, pieces_path) for i in range(parts)]
    if parts == 1:
        return looked_up[0].drop("row")
    every = staged(looked_up[0], "aligned")
    for i, more in enumerate(looked_up[1:]):
        every = every.unionAll(staged(more, f"aligned-{i}"))
    sums = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
    same = [F.first(c).alias(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")]
    return every.groupBy("row").agg(*same, *sums).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def with_counts(spark: SparkSession, rows: DataFrame, found: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Second pass: align the texts again and look up the counts of the pairs ``found``."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy() for b in batches)])
        index = PerfectHash.build(keys)
        ordered = np.empty_like(keys)
        ordered[index.numbers(keys)] = keys
        yield pa.RecordBatch.from_arrays([pa.array([index.sizes.tobytes()]), pa.array([index.bits.tobytes()]),
                                          pa.array([ordered.tobytes()])], ["sizes", "bits", "keys"])

    built = found.select("pair").distinct().coalesce(1).mapInArrow(numbered, "sizes binary, bits binary, keys binary").collect()
    sizes, bits, keys = (np.frombuffer(column, kind) for column, kind in zip(built[0] if built else [b""] * 3, (np.int64, U, np.int64)))
    counts = summed(spark, found, (sizes, bits, keys), len(keys))
    highest = np.zeros(int((keys % SECOND_IDS).max(initial=-1)) + 1, np.int64)
    np.maximum.at(highest, keys % SECOND_IDS, counts)
    shared = spark.sparkContext.broadcast((sizes, bits, keys, counts, highest))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, bits, keys, counts, highest = shared.value
        hashed, aligner, row = PerfectHash(sizes, bits), Aligner(ranks_path, pieces_path), TaskContext.get().partitionId() << 40
        for ids, texts in by_size(batches):
            found = aligner.align(texts, with_groups=True)
            at = checked_numbers(hashed, keys, found.pairs)
            times = np.where(at >= 0, counts[at], 0) if len(keys) else np.zeros(len(at), np.int64)
            best = (at >= 0) & (times == highest[np.minimum(found.pairs % SECOND_IDS, len(highest) - 1)]) if len(keys) else at >= 0
            of_word = np.zeros((len(found.n_a) + 1, 6), np.int64)
            of_word[:-1, :3] = np.column_stack([found.n_a, found.n_b, found.n_groups])
            for column, values in zip((3, 4, 5), (np.ones_like(times), best, times)):
                np.add.at(of_word[:, column], found.word_of_pair, values)
            # A word without anything behind each text, so that none is without words.
            words = [np.append([] if held is None else held, len(found.n_a)).astype(np.int64) for held in found.texts]
            starts = np.cumsum([0, *map(len, words)])[:-1]
            sums = np.add.reduceat(of_word[np.concatenate(words)], starts)
            groups = [hashlib.sha256("".join([found.groups[w] for w in held[:-1].tolist()])[:-1].encode()).hexdigest()
                      if len(held) > 1 else "" for held in words]
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.arange(row, row + len(ids))), *map(pa.array, sums.T), pa.array(groups)],
                                             ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
            row += len(ids)

    id_kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(aligned, f"doc_id {id_kind}, row long, n_a long, n_b long, n_groups long, n_links long, "
                                    "n_best long, count_sum long, groups string")


def pieces(folder: str | None = None) -> str:
    """Model file of the 32k piece vocabulary in ``folder``, by default that which TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens of the byte-level vocabulary linked with those of the piece vocabulary."""
    return align_vocabularies(documents(spark, data_dir), vocabulary(), pieces()).withColumnRenamed("groups", "groups_sha256")
