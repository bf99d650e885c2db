"""The highest-scoring documents for each query text, by the terms that they share.

Each task lays a query's documents over its terms' posting lists and groups them
by the mask of terms they hold.  All documents of a mask score at most the sum of
its terms' highest scores, so masks are taken by falling maximum until the next
one can't reach the documents found so far.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtier.llm.tables import documents, staged
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

#: Queries that are searched for in one pass over the documents.
QUERIES_AT_ONCE = 5_000
#: Documents whose masks are held at once.
DOCS_AT_ONCE = 1 << 15
#: In text as UTF-8: digits, letters and all bytes of non-ASCII characters make up terms; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Stands for a missing document id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Postings:
    """Which documents of a block hold each term, and what an occurrence there is worth."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, held: np.ndarray, term: np.ndarray, tf: np.ndarray,
                 n_docs: int, n_terms: int):
        self.ids = ids
        sizes, at = np.unique(lengths, return_inverse=True)
        # In Python's own integers: the product passes 64 bits in a very large corpus.
        m = np.array([75 + 25 * int(n) * n_docs // n_terms for n in sizes], np.int64)[at]
        doc = np.repeat(np.arange(len(ids)), held)
        order = np.argsort(term, kind="stable")
        self.doc = doc[order]
        self.worth = ((1_000_000_000 * tf) // (1000 * tf + 12 * m[doc]))[order]
        self.terms, firsts = np.unique(term[order], return_index=True)
        self.edges = np.append(firsts, len(doc))
        self.most = np.maximum.reduceat(self.worth, firsts) if len(doc) else np.zeros(0, np.int64)

    def best(self, query: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that may be among the ``k`` best; those below ``least`` may be left out."""
        at = np.searchsorted(self.terms, query)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == query[here]
        at, weights = at[here], weights[here]
        lists = [slice(a, b) for a, b in zip(self.edges[at], self.edges[at + 1])]
        top = weights * self.most[at]
        # One bit for each term, by falling weight; bits beyond 64 go to further columns.
        masks = np.zeros((len(at) // 64 + 1, len(self.ids)), np.uint64)
        for j, rows in enumerate(lists):
            masks[j // 64, self.doc[rows]] |= np.uint64(1 << j % 64)
        some = np.flatnonzero(masks.any(axis=0))
        if not len(some):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = some[np.lexsort(masks[:, some])]
        sorted_masks = masks[:, order]
        firsts = np.flatnonzero(np.append(True, (sorted_masks[:, 1:] != sorted_masks[:, :-1]).any(axis=0)))
        distinct = sorted_masks[:, firsts]
        limit = np.zeros(len(firsts), np.int64)
        for j, value in enumerate(top.tolist()):
            limit += value * ((distinct[j // 64] >> np.uint64(j % 64)) & np.uint64(1)).astype(np.int64)
        edges = np.append(firsts, len(order))
        falling = np.argsort(-limit, kind="stable")
        scores, ids, done, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 16
        while done < len(falling) and limit[falling[done]] >= max(least, 1):
            group = falling[done:done + step]
            docs = np.sort(np.concatenate([order[edges[g]:edges[g + 1]] for g in group]))
            found = np.zeros(len(docs), np.int64)
            for rows, weight in zip(lists, weights):
                held = self.doc[rows]
                place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                found += np.where(held[place] == docs, weight * self.worth[rows][place], 0)
            scores, ids = highest(np.append(scores, found), np.append(ids, self.ids[docs]), k)
            if len(scores) == k:
                least = max(least, int(scores[-1]))
            done, step = done + step, 2 * step
        return scores, ids


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0, equal ones by id."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def search(docs: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", id_col: str = "doc_id",
           query_text: str = "text", query_id: str = "item_id", queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters, with only A-Z lower-cased.
    Rare terms weigh more, repeats in a document count less and less, long documents need
    more of them.  Equal scores are ranked by id, rows without an id last.  A query with the id
    and text of another counts once; one id with several texts is ranked for each of them.
    Null texts have no terms; without queries or documents there are no rows.
    """
    distinct = queries.select(F.col(f"`{query_id}`").alias("item_id"), F.col(f"`{query_text}`").alias("text")).distinct()
    passes = max(1, math.ceil(distinct.count() / queries_at_once))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    parts = [search_pass(docs, distinct.filter(part == i), k, text, id_col) for i in range(passes)]
    found = parts[0]
    for more in parts[1:]:
        found = found.unionAll(more)
    return found


def search_pass(docs: DataFrame, queries: DataFrame, k: int, text: str, id_col: str) -> DataFrame:
    spark = docs.sparkSession
    asked = queries.collect()  # at most about ``queries_at_once``
    wanted = [Counter(terms((q.text or "").encode())) for q in asked]
    number = {term: i for i, term in enumerate(dict.fromkeys(t for w in wanted for t in w))}
    known = spark.sparkContext.broadcast(number)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            lengths, held, tfs = [], [], []
            for value in batch.column(1).cast(pa.binary()):
                words = terms(value.as_py())
                hits = [(number[t], n) for t, n in Counter(words).items() if t in number]
                lengths.append(len(words))
                held.append([t for t, _ in hits])
                tfs.append([n for _, n in hits])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(tfs, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tfs"])

    index = staged(rows.mapInArrow(matched, "doc_id long, n long, terms array<int>, tfs array<long>").filter("n > 0"), "postings")
    size = index.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = {r.term: r.n for r in index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * size.docs + 2) / (2 * n + 1))) for t, n in df.items()}
    searched = []
    for wants in wanted:
        query = sorted(((number[t], weight[number[t]] * n) for t, n in wants.items() if number[t] in weight), key=lambda x: -x[1])
        searched.append((np.array([t for t, _ in query], np.int64), np.array([w for _, w in query], np.int64)))
    shared = spark.sparkContext.broadcast(searched)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

        def take(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, lengths, lists, tfs = (c.chunk(0) for c in table.columns)
            block = Postings(ids.fill_null(int(NO_ID)).to_numpy(), lengths.to_numpy(), np.diff(lists.offsets.to_numpy()),
                             lists.flatten().to_numpy(), tfs.flatten().to_numpy(), size.docs, size.terms)
            for i, (query, weights) in enumerate(queries):
                scores, found = best[i]
                more = block.best(query, weights, k, int(scores[-1]) if len(scores) == k else 0)
                best[i] = highest(np.append(scores, more[0]), np.append(found, more[1]), k)

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= DOCS_AT_ONCE:
                take(held)
                held, n = [], 0
        if n:
            take(held)
        item = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    found = index.mapInArrow(ranked, "item long, doc_id long, score long")
    by_score = (F.desc("score"), F.asc_nulls_last("doc_id"))
    # Every task has found up to k documents: the best of each of many parts first, then the best of all.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(32))
    for group in (["item", part], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*by_score))).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(asked)], f"item long, item_id {dict(queries.dtypes)['item_id']}")
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, to find where its text has leaked to."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
