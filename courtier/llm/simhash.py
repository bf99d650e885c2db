"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are compared by joining a binary trie with itself: pairs of nodes
are walked down together, differing bits add up, and a pair is left as soon as
they exceed the limit.  The trie is rooted at several choices of bit blocks, one
task for each root value: two fingerprints with at most ``max_bits`` differing
bits agree in full on at least ``match`` of ``max_bits + match`` blocks, so every
link is found below some root.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.llm.components import smallest_reachable
from courtier.llm.tables import as_record, documents, staged
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

#: Fingerprints expected below one root; beyond it roots take more bits.
PER_ROOT = 2_000
#: Fingerprints below one root that one task compares; larger roots are dealt out as pairs of parts.
PER_TASK = 200_000
#: Nodes of fingerprints that only rows without an id have are numbered from here.
NAMELESS = 1 << 62
#: Node pairs with at most so many row pairs are compared row by row.
LEAF_PAIRS = 256
#: Node pairs, and row pairs, handled at once; they bound a task's memory.
NODES_AT_ONCE, PAIRS_AT_ONCE = 1 << 16, 1 << 20


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the word shingles of ``text``, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # of bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    stops = (ends - 1).tolist()
    span = min(shingle, n) - 1
    counts, total = np.zeros(64, dtype=np.int64), n - span
    for at in range(0, total, 65536):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[at:min(at + 65536, total)], stops[at + span:])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > total))


def row_keys(text: str, id_col: str) -> list[Column]:
    """Two hashes that tell rows apart by id and text; equal rows share them."""
    both = F.col(f"`{id_col}`"), F.col(f"`{text}`")
    return [F.xxhash64(F.lit(seed), *both).alias(name) for seed, name in enumerate(("key", "key_2"))]


def with_fingerprints(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle: int = 4) -> DataFrame:
    """(doc_id, print, key, key_2): the 64-bit fingerprint as a signed long, of whole texts; null counts as empty."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), *row_keys(text, id_col))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "print", "key", "key_2"])

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(hashed, f"doc_id {kind}, print long, key long, key_2 long")


def blocks(max_bits: int, match: int) -> list[int]:
    """Masks of the ``max_bits + match`` blocks of bits."""
    edges = np.linspace(0, 64, max_bits + match + 1).astype(int)
    return [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges[:-1], edges[1:])]


def roots(max_bits: int, n: int, per_root: int = PER_ROOT) -> list[int]:
    """Masks of the bits that must agree below each choice of root, for ``n`` fingerprints."""
    match = next((m for m in range(1, 5) if n / 2 ** (64 * m / (max_bits + m)) <= per_root), 4)
    return [sum(choice) for choice in combinations(blocks(max_bits, match), match)]


class Links:
    """Groups of linked rows, each named by its smallest row index."""

    def __init__(self, n: int):
        self.group = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.group[a], self.group[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.group, np.maximum(x, y), np.minimum(x, y))
            while ((up := self.group[self.group]) != self.group).any():
                self.group = up


def join_trie(prints: np.ndarray, tree: np.ndarray, max_bits: int) -> np.ndarray:
    """Link all fingerprints of the same tree that differ in at most ``max_bits`` bits; returns each row's group.

    Rows must be sorted by (tree, print).  A node is a range of rows that agree
    on the bits above its level.  Node pairs wait on a stack in blocks, so memory
    stays bounded; pairs whose rows are all in one group already are left out.
    """
    links = Links(len(prints))
    firsts = np.flatnonzero(np.concatenate([[True], tree[1:] != tree[:-1]])) if len(tree) else np.zeros(0, int)
    lasts = np.concatenate([firsts[1:], [len(tree)]]) if len(tree) else firsts
    many = lasts - firsts > 1
    firsts, lasts = firsts[many], lasts[many]
    stack = [(63, firsts, lasts, firsts, lasts, np.zeros(len(firsts), int))]
    while stack:
        bit, *nodes = stack.pop()
        if len(nodes[0]) > NODES_AT_ONCE:
            stack += [(bit, *(x[i:i + NODES_AT_ONCE] for x in nodes))
                      for i in range(0, len(nodes[0]), NODES_AT_ONCE)][::-1]
            continue
        a0, a1, b0, b1, off = nodes
        changes = np.concatenate([[0], np.cumsum(links.group[1:] != links.group[:-1])])
        apart = ((links.group[a0] != links.group[b0]) | (changes[a0] != changes[a1 - 1])
                 | (changes[b0] != changes[b1 - 1]))
        small = (a1 - a0) * (b1 - b0) <= LEAF_PAIRS
        leaf, inner = apart & (small | (bit < 0)), apart & ~small & (bit >= 0)
        compare_leaves(prints, links, max_bits, a0[leaf], a1[leaf], b0[leaf], b1[leaf])
        a0, a1, b0, b1, off = (x[inner] for x in (a0, a1, b0, b1, off))
        am, bm = split(prints, a0, a1, bit), split(prints, b0, b1, bit)
        two = a0 != b0  # a node paired with itself has one mixed pair of children, not two
        children = np.concatenate([(a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1),
                                   np.array((am, a1, b0, bm, off + 1))[:, two]], axis=1)
        live = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        if live.any():
            stack.append((bit - 1, *children[:, live]))
    return links.group


def split(prints: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """First row of each range [lo, hi) whose ``bit`` is set, by binary search in all ranges at once."""
    lo, hi, mask = lo.copy(), hi.copy(), np.uint64(1 << bit)
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        is_set = (prints[np.minimum(mid, len(prints) - 1)] & mask) != 0
        hi = np.where(open_ & is_set, mid, hi)
        lo = np.where(open_ & ~is_set, mid + 1, lo)
    return lo


def compare_leaves(prints, links, max_bits, a0, a1, b0, b1) -> None:
    """Compare every row of each first range with every row of the second."""
    pairs = (a1 - a0) * (b1 - b0)
    upto = np.cumsum(pairs)
    start = 0
    while start < len(pairs):
        done = upto[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(upto, done + PAIRS_AT_ONCE)))
        n = pairs[start:stop]
        which = np.repeat(np.arange(start, stop), n)
        k = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        width = (b1 - b0)[which]
        a, b = a0[which] + k // width, b0[which] + k % width
        near = (a < b) & (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits)
        links.join(a[near], b[near])
        start = stop


def near_links(prints: DataFrame, max_bits: int, per_root: int = PER_ROOT, per_task: int = PER_TASK) -> DataFrame:
    """(node, root): enough links to connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per distinct fingerprint: ``print`` and ``node``, an id
    that orders them.  Each task returns at most one link per row it reads.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in roots(max_bits, prints.count(), per_root)]
    rooted = prints.select("node", "print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(masks)])).alias("root"))
    # Roots with very many fingerprints: parts of bounded size, every two of which meet in one task.
    parts = (rooted.groupBy("root").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
             .select("root", F.ceil(F.col("n") / per_task).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print", F.lit(7)), F.col("parts")).cast("int")
    meeting = (rooted.join(parts, "root").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("node", "print", F.xxhash64("root.choice", "root.value", F.least("own", "other"),
                                                   F.greatest("own", "other")).alias("tree")))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, held = [], 0
        for batch in batches:
            kept.append(batch)
            held += len(batch)
            if held >= 2 * per_task:  # a tree that may go on in the next batch is carried over
                table = pa.Table.from_batches(kept)
                tree = table.column("tree").to_numpy()
                cut = int(np.searchsorted(tree, tree[-1]))
                if cut:
                    yield from linked(table.slice(0, cut))
                    kept, held = table.slice(cut).to_batches(), len(table) - cut
        if held:
            yield from linked(pa.Table.from_batches(kept))

    def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node, tree = table.column("node").to_numpy(), table.column("tree").to_numpy()
        value = table.column("print").to_numpy().view(np.uint64)
        order = np.lexsort((value, tree))
        node, group = node[order], join_trie(value[order], tree[order], max_bits)
        least = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(least, group, node)
        root = least[group]
        link = root != node
        yield pa.RecordBatch.from_arrays([pa.array(node[link]), pa.array(root[link])], ["node", "root"])

    return (meeting.repartition("tree").sortWithinPartitions("tree")
            .mapInArrow(joined, "node long, root long").distinct())


def grouped(docs: DataFrame, node: Column, shingle: int, max_bits: int, text: str, id_col: str, per_root: int, per_task: int) -> DataFrame:
    """(doc_id, print, key, key_2, group): ``group`` is the smallest ``node`` of the group.

    ``node`` numbers fingerprints; those with the same number count as linked.
    """
    prints = staged(with_fingerprints(docs, text, id_col, shingle), "fingerprints")
    distinct = staged(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).withColumn("node", node), "distinct-fingerprints")
    roots_of = smallest_reachable(staged(near_links(distinct, max_bits, per_root, per_task), "fingerprint-links"))
    named = distinct.join(roots_of, "node", "left").select("print", F.coalesce("root", "node").alias("group"))
    return prints.join(named, "print")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text",
                          id_col: str = "doc_id", per_root: int = PER_ROOT, per_task: int = PER_TASK) -> DataFrame:
    """(doc_id, print, component_id) for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links.  Texts
    without words have fingerprint 0 and are linked like any other.  Rows with a
    null id join the group they belong to without naming it.  Rows with one id
    count as one document; all of them are returned.  Ids are integers below 2**62.
    """
    by_id = F.coalesce(F.col("first_id").cast("long"), F.col("print").bitwiseAND(F.lit(NAMELESS - 1)) + F.lit(NAMELESS))
    groups = grouped(docs, by_id, shingle, max_bits, text, id_col, per_root, per_task)
    return groups.select("doc_id", "print", F.when(F.col("group") < NAMELESS, F.col("group")).alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text", id_col: str = "doc_id",
                     per_root: int = PER_ROOT, per_task: int = PER_TASK) -> DataFrame:
    """One document of each group, that with the smallest id, with the columns it came with.

    Rows are told apart by id and text: if an id has several texts, each is judged in the
    group it belongs to, and groups that share only an id stay apart.  A row without an id
    stays only in a group without ids.  Equal rows stay or go together.
    """
    groups = staged(grouped(docs, F.col("print"), shingle, max_bits, text, id_col, per_root, per_task), "near-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key", "key_2")).alias("first")
    kept = groups.groupBy("group").agg(first)
    dropped = staged(groups.join(kept, "group").where((F.col("key") != F.col("first.key")) | (F.col("key_2") != F.col("first.key_2")))
                     .select("key", "key_2").distinct(), "near-copies")
    rows = docs.select(as_record(docs), *row_keys(text, id_col))
    return rows.join(dropped, ["key", "key_2"], "left_anti").select("record.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
