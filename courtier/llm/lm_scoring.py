"""Log probability of whole texts under a word-pair model kept in a log-frequency Bloom filter.

The filter holds no counts but levels: a word or word pair that occurs often
enough for level q is entered once for each of the levels 1 to q.  Probing level
after level until one is missing gives its level back, and each level stands for
the mean count of what was entered at it.  Pairs are smoothed towards words.

The filter consists of segments of bounded size whose number grows with the
corpus.  Up to ``FILTER_BYTES`` in all, every worker gets the whole filter;
beyond that, keys travel to the segment that answers for them.  Keys always
travel as sorted blocks, each key once for millions of tokens.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtier.llm.tables import documents, staged
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

#: Largest filter that is sent whole to every worker.
FILTER_BYTES = 16 << 20
#: Words with at least this share of all tokens are frequent; so there are at most 1 / share of them.
FREQUENT_SHARE = 1e-5
#: Keys of one segment, before equal ones are added up.
KEYS_PER_SEGMENT = 2_000_000
#: Keys, or different words, that a counting task holds before it hands on their counts.
KEYS_AT_ONCE = 2_000_000
WORDS_AT_ONCE = 250_000
#: Texts that are looked up together.
TEXT_BYTES_AT_ONCE = 4 << 20
#: Texts, on average, whose keys travel together to the segments.
CHUNK_BYTES = 8 << 20
#: Filter bits for each entry, which sets four bits of one 64-bit word: two for each of two 12-bit numbers.
BITS_PER_ENTRY = 10
TWO_BITS = (np.uint64(1) << np.arange(4096, dtype=np.uint64) % np.uint64(64)) | (np.uint64(1) << np.arange(4096, dtype=np.uint64) // np.uint64(64))
#: Least count of each level; each is about 1.5 times the one before.
LEVELS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
#: Neither is a word: they mark where a text starts and ends.
START, END = b" ", b"\n"
#: Weight of a word's own probability, in occurrences of the word before it.
PRIOR = 20.0

U = np.uint64


def tokens(text: bytes | None) -> list[bytes]:
    """Words, with A-Z lower-cased, and an end mark; bytes.split() cuts at ASCII white space only."""
    return [*(text or b"").lower().split(), END]


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers after which all bits depend on all bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


class WordHashes(dict):
    """Hash of each word, worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_AT_ONCE:
            self.clear()
        self[word] = number = xxh64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), U, len(words))


def word_keys(hashes: np.ndarray) -> np.ndarray:
    return scrambled(hashes) & ~U(1)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return scrambled(first * U(0x9E3779B97F4A7C15) + second) | U(1)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Ascending keys, each once: for millions of them, many times faster than ``np.unique``, which hashes them."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """Segments cut the range of keys into equal parts."""
    return ((keys >> U(32)) * U(segments)) >> U(32)


def entries(keys: np.ndarray, level: int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """For each key at a level, its word among ``size`` words and the bits that it sets there."""
    mixed = scrambled(keys + U(level * 0x632BE59BD9B4E019 & (1 << 64) - 1))
    bits = TWO_BITS[mixed & U(4095)] | TWO_BITS[(mixed >> U(12)) & U(4095)]
    return ((mixed >> U(32)) * np.asarray(size, U)) >> U(32), bits


def as_planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their lowest bytes first, then the second ones, and so on: of small numbers, most planes are zero and compress away."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(U).ravel() for x in column]


def as_steps(keys: np.ndarray) -> bytes:
    """Ascending keys by their differences."""
    return as_planes(np.diff(keys, prepend=U(0)))


def from_steps(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.cumsum(steps, dtype=U) for steps in from_planes(column)]


def by_segment(keys: np.ndarray, segments: int) -> Iterator[tuple[int, slice]]:
    """Each segment that ascending keys fall into, and where its keys lie."""
    number = segment_of(keys, segments)
    edges = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1], [True]]))
    return ((int(number[low]), slice(low, high)) for low, high in zip(edges[:-1], edges[1:]))


class LevelFilter:
    """Segments of the filter, laid end to end."""

    def __init__(self, segments: int, numbers: np.ndarray, lengths: np.ndarray, words: np.ndarray):
        self.segments = segments
        self.sizes, self.starts = np.zeros((2, segments), U)
        self.sizes[numbers] = lengths
        self.starts[numbers] = np.cumsum(lengths) - lengths
        self.words = words

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, 0 if it was never entered; a few are found above their true level."""
        keys, back = np.unique(keys, return_inverse=True)
        return self.levels_of_distinct(keys)[back]

    def levels_of_distinct(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), np.int64)
        segment = segment_of(keys, self.segments)
        size, start = self.sizes[segment], self.starts[segment]
        left = np.flatnonzero(size)
        for level in range(1, len(LEVELS) + 1):
            at, bits = entries(keys[left], level, size[left])
            left = left[self.words[start[left] + at] & bits == bits]
            if not len(left):
                break
            found[left] = level
        return found


def build_segments(segments: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
    """(segment, words, how many keys and occurrences each level has, words first, keys and counts of words) for the segments of these keys."""
    keys, at = np.unique(keys, return_inverse=True)
    counts = np.bincount(at, counts, len(keys)).astype(np.int64)
    levels = np.searchsorted(LEVELS, counts, side="right")
    for segment, part in by_segment(keys, segments):
        own, level, times = keys[part], levels[part], counts[part]
        words = np.zeros(int(level.sum()) * BITS_PER_ENTRY // 64 + 1, U)
        for q in range(1, int(level.max()) + 1):
            where, bits = entries(own[level >= q], q, len(words))
            np.bitwise_or.at(words, where, bits)
        kind = (own & U(1)).astype(np.int64) * (len(LEVELS) + 1) + level
        width = 2 * (len(LEVELS) + 1)
        single = own & U(1) == 0
        yield segment, words, np.bincount(kind, minlength=width), np.bincount(kind, times, width), own[single], times[single]


@dataclass
class WordPairModel:
    """What a corpus was found to hold.

    ``vocabulary`` has (word, n), ``filter`` (segment, words, and the keys and counts of its single
    words) and both lie in the shared folder; ``frequent`` has the counts of the most frequent words, ``values`` the
    mean count of each level, for words and for pairs.
    """

    vocabulary: DataFrame
    filter: DataFrame
    segments: int
    frequent: dict[bytes, int]
    values: np.ndarray
    n_tokens: int
    n_distinct: int


def text_column(docs: DataFrame, text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() for value in column.cast(pa.binary()))


def learn_word_pairs(docs: DataFrame, text: str = "text") -> WordPairModel:
    """Count the words and word pairs of all ``docs``; a null text counts as empty, a repeated row each time."""
    rows = docs.select(text_column(docs, text))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              ["word", "n"])
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                counts.update(tokens(text))
                if len(counts) > WORDS_AT_ONCE:
                    yield out()
                    counts.clear()
        if counts:
            yield out()

    vocabulary = staged(rows.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    frequent = {bytes(r.word): r.n for r in vocabulary.filter(F.col("n") >= F.lit(size.tokens * FREQUENT_SHARE)).collect()}
    # A token gives a key for itself, one for its pair, and with the start marks at most three in all.
    segments = 3 * size.tokens // KEYS_PER_SEGMENT + 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, n = WordHashes(), [], 0

        def out():
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            found = [(segment, as_steps(keys[part]), as_planes(counts[part])) for segment, part in by_segment(keys, segments)]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), (pa.int32(), pa.binary(), pa.binary()))],
                                              ["segment", "keys", "counts"])
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                words = hashes.of([START, *tokens(text)])
                held += [word_keys(words), pair_keys(words[:-1], words[1:])]
                n += 2 * len(words)
                if n >= KEYS_AT_ONCE:
                    yield out()
                    held, n = [], 0
        if held:
            yield out()

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            for segment, words, n_keys, n_occurrences, keys, counts in build_segments(
                    segments, np.concatenate(from_steps(table.column("keys"))), np.concatenate(from_planes(table.column("counts")))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment], pa.int32()), pa.array([words.tobytes()], pa.binary()),
                     pa.array([n_keys.tolist()], pa.list_(pa.int64())), pa.array([n_occurrences.tolist()], pa.list_(pa.float64())),
                     pa.array([as_steps(keys)], pa.binary()), pa.array([as_planes(counts)], pa.binary())],
                    ["segment", "words", "n_keys", "n_occurrences", "keys", "counts"])

    table = staged(rows.mapInArrow(keyed, "segment int, keys binary, counts binary").repartition(segments, "segment")
                   .mapInArrow(built, "segment int, words binary, n_keys array<long>, n_occurrences array<double>, "
                                      "keys binary, counts binary"), "level-filter")
    means = (table.select(F.posexplode(F.arrays_zip("n_keys", "n_occurrences"))).groupBy("pos")
             .agg((F.sum("col.n_occurrences") / F.greatest(F.sum("col.n_keys"), F.lit(1))).alias("mean")))
    values = np.zeros(2 * (len(LEVELS) + 1))
    for r in means.collect():  # one row for each level
        values[r.pos] = r.mean
    return WordPairModel(vocabulary, table.select("segment", "words", "keys", "counts"), segments, frequent, values.reshape(2, -1),
                         size.tokens, size.words)


def log10_probability(model: WordPairModel, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Of each token, from the levels of the token, of the one before it and of both together."""
    words, pairs = model.values
    alone = (words[word] + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
    return np.log10((np.minimum(pairs[pair], np.minimum(words[word], words[before])) + PRIOR * alone) / (words[before] + PRIOR))


def text_keys(hashes: WordHashes, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each text's start mark and tokens, end to end, keys of every two neighbours, and where each text starts."""
    hashed = hashes.of([w for words in texts for w in (START, *words)])
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    return word_keys(hashed), pair_keys(hashed[:-1], hashed[1:]), starts


def token_sums(model: WordPairModel, single: np.ndarray, pair: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log probability of each text, from the levels of what ``text_keys`` gives."""
    each = log10_probability(model, single[1:], single[:-1], pair)
    each[starts[1:-1] - 1] = 0  # a start mark behind the end of the text before
    return np.add.reduceat(each, starts[:-1])


def blocks(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Texts by the few megabytes; a longer one comes alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > TEXT_BYTES_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def score_texts(docs: DataFrame, model: WordPairModel, text: str = "text", id_col: str = "doc_id",
                filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Log probabilities of every whole text: ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the model's log10 probability of the text and its end; ``base_score``
    that of a model of single words with exact counts, of which ``n_known`` tokens were
    seen in training.  Texts without words have one token, their end.  Null texts
    count as empty; repeated rows and null ids come back as they are.
    """
    spark = docs.sparkSession
    total = float(model.n_tokens + 0.5 * (model.n_distinct + 1))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_column(docs, text))
    id_kind = dict(rows.dtypes)["doc_id"]
    numbers = WordPairModel(None, None, model.segments, {}, model.values, model.n_tokens, model.n_distinct)
    size = model.filter.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    if size > filter_bytes:
        return scores_by_exchange(rows, model.filter, numbers)
    parts = model.filter.select("segment", "words").toArrow()
    words = [np.frombuffer(w.as_buffer(), U) for w in parts.column("words")]
    whole = (model.segments, parts.column("segment").to_numpy(), np.array([len(w) for w in words], np.int64),
             np.concatenate([*words, np.zeros(0, U)]))
    shared = spark.sparkContext.broadcast((model.frequent, whole))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        frequent, parts = shared.value
        levels_of = LevelFilter(*parts)
        hashes, row = WordHashes(), TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for texts in blocks(as_bytes(batch.column(1))):
                ids = batch.column(0)[done:done + len(texts)]
                done += len(texts)
                texts = [tokens(text) for text in texts]
                singles, pairs, starts = text_keys(hashes, texts)
                scores = token_sums(numbers, levels_of.levels(singles), levels_of.levels(pairs), starts)
                known, base, rare, rare_times, ends = [], [], [], [], [0]
                for words in texts:
                    counts = Counter(words)
                    seen = np.array([(n, frequent[w]) for w, n in counts.items() if w in frequent], float).reshape(-1, 2).T
                    known.append(int(seen[0].sum()))
                    base.append(float(seen[0] @ np.log10((seen[1] + 0.5) / total)))
                    others = [w for w in counts if w not in frequent]
                    rare += others
                    rare_times += map(counts.__getitem__, others)
                    ends.append(len(rare))
                others = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(rare_times, pa.int64())], ["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.arange(row, row + len(texts))), pa.array([len(words) for words in texts], pa.int64()),
                     pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others),
                     pa.array(scores, pa.float64())],
                    ["doc_id", "row", "n_tokens", "known", "base", "rare", "score"])
                row += len(texts)

    first = staged(rows.mapInArrow(scored, f"doc_id {id_kind}, row long, n_tokens long, known long, base double, "
                                           "rare array<struct<word:binary,times:long>>, score double"), "scored")
    # Words outside the frequent ones: their counts come from the vocabulary, by a join.
    count = F.coalesce("n", F.lit(0))
    rest = (first.select("row", F.inline("rare")).join(model.vocabulary, "word", "left").groupBy("row")
            .agg(F.sum(F.when(count > 0, F.col("times"))).alias("rare_known"),
                 F.sum(F.col("times") * F.log10((count + 0.5) / total)).alias("rare_base")))
    return first.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score")


def scores_by_exchange(rows: DataFrame, filter: DataFrame, numbers: WordPairModel) -> DataFrame:
    """As ``score_texts``, for (doc_id, text), with each key answered by the one segment that may hold it.

    Texts are dealt into chunks by their hash.  A chunk asks for each of its keys once, in
    ascending order, so the answers are a byte for each key and, for words, their exact count.
    """
    segments, total = numbers.segments, float(numbers.n_tokens + 0.5 * (numbers.n_distinct + 1))
    chunks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))).repartition(chunks, "chunk")
    hashes = WordHashes()

    def asked(texts: pa.Table) -> pa.Table:
        singles, pairs, _ = text_keys(hashes, [tokens(text) for text in as_bytes(texts.column("text"))])
        keys = distinct(np.concatenate([singles, pairs]))
        found = [(segment, as_steps(keys[part])) for segment, part in by_segment(keys, segments)]
        return pa.table({"segment": pa.array([f[0] for f in found], pa.int32()), "chunk": pa.repeat(texts.column("chunk")[0], len(found)),
                         "keys": pa.array([f[1] for f in found], pa.binary())})

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, counts = None, np.zeros(0, U), np.zeros(0, U)
        for batch in batches:  # each segment comes before the keys that it answers for
            out = []
            for i, keys in enumerate(from_steps(batch.column("keys"))):
                segment, chunk = batch.column("segment")[i].as_py(), batch.column("chunk")[i].as_py()
                if chunk is None:
                    bits = np.frombuffer(batch.column("words")[i].as_buffer(), U)
                    part = LevelFilter(segments, np.array([segment]), np.array([len(bits)]), bits)
                    words, counts = np.append(keys, ~U(0)), np.append(*from_planes(batch.column("counts").slice(i, 1)), U(0))
                    continue
                levels = part.levels_of_distinct(keys) if part else np.zeros(len(keys), np.int64)
                single = keys[keys & U(1) == 0]
                at = np.searchsorted(words[:-1], single)
                times = np.where(words[at] == single, counts[at], U(0)) if part else np.zeros(len(single), U)
                out.append((chunk, segment, levels.astype(np.uint8).tobytes(), as_planes(times)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    ["chunk", "segment", "levels", "counts"])

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("segment")
        levels = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in answers.column("levels")])
        singles, pairs, starts = text_keys(hashes, [tokens(text) for text in as_bytes(texts.column("text"))])
        keys, at = np.unique(np.concatenate([singles, pairs]), return_inverse=True)
        counts = np.zeros(len(keys))
        counts[keys & U(1) == 0] = np.concatenate(from_planes(answers.column("counts")))
        single, pair = np.split(at, [len(singles)])
        times = counts[single]
        base, known = np.log10((times + 0.5) / total), times > 0
        base[starts[:-1]], known[starts[:-1]] = 0, False  # start marks are no tokens
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_tokens": np.diff(starts) - 1, "n_known": np.add.reduceat(known.astype(np.int64), starts[:-1]),
            "base_score": np.add.reduceat(base, starts[:-1]), "score": token_sums(numbers, levels[single], levels[pair], starts)})

    none = F.lit(None)
    requests = dealt.groupBy("chunk").applyInArrow(asked, "segment int, chunk long, keys binary").select(
        "segment", "chunk", "keys", none.cast("binary").alias("words"), none.cast("binary").alias("counts"))
    held = filter.select("segment", none.cast("long").alias("chunk"), "keys", "words", "counts")
    answers = (held.unionAll(requests).repartition(segments, "segment").sortWithinPartitions("segment", F.asc_nulls_first("chunk"))
               .mapInArrow(answered, "chunk long, segment int, levels binary, counts binary").repartition(chunks, "chunk"))
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        scored, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all documents that training leaves out, chosen by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 1, F.lit(False))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    docs = documents(spark, data_dir)
    model = learn_word_pairs(docs.filter(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
