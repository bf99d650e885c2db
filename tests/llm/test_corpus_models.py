"""Text probabilities, lexical search and token alignment against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from courtier.llm import lexical_search, lm_scoring, packing, token_alignment

SCHEMA = "doc_id long, text string, score string, row string, n string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("adeilnorst"), rng.integers(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 120), p=np.arange(300, 0, -1) / 45150)) for _ in range(70)]
    texts += [texts[0], texts[0].upper(), None, "", " \n\t ", "É é É straße 東京 x", "a  b   c\n \n d 's I'll 12,5",
              "<|endoftext|> <s> <unk>", "x▁y spoils it", "tab\tand\x0bfeed end ", "z" * 5000, " ".join(words * 20)]
    return [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, texts[1], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_row(rows, key):
    """As a bag: ids may repeat or be missing."""
    return sorted((key(r) for r in rows), key=repr)


@pytest.mark.parametrize("filter_bytes", [lm_scoring.FILTER_BYTES, 0])
def test_text_probabilities(docs, rows, filter_bytes):
    train = docs.filter("doc_id % 4 != 1")
    model = lm_scoring.learn_word_pairs(train)
    words = [(r[0], re.findall(r"[^\x20\x09-\x0D]+", lower(r[1])) + ["\n"]) for r in rows]
    counts = Counter(w for i, ws in words if i is not None and i % 4 != 1 for w in ws)
    pairs = Counter(p for i, ws in words if i is not None and i % 4 != 1 for p in zip([" ", *ws], ws))
    total, distinct = sum(counts.values()), len(counts)
    counts[" "] = sum(i is not None and i % 4 != 1 for i, _ in words)
    assert (model.n_tokens, model.n_distinct) == (total, distinct)

    def base(w):
        return math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1)))

    def exact(before, w):
        return math.log10((pairs[before, w] + lm_scoring.PRIOR * 10 ** base(w)) / (counts[before] + lm_scoring.PRIOR))

    got = lm_scoring.score_texts(docs, model, filter_bytes=filter_bytes).collect()
    assert by_row(got, lambda r: (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6))) == by_row(
        words, lambda r: (r[0], len(r[1]), sum(counts[w] > 0 for w in r[1]), round(sum(map(base, r[1])), 6)))
    want = {i: sum(map(exact, [" ", *ws], ws)) for i, ws in words}
    # Counts are rounded to levels, so scores are near those of the exact counts.
    away = [abs(r.score - want[r.doc_id]) / abs(want[r.doc_id]) for r in got]
    assert np.mean(away) < 0.05 and max(away) < 0.5, sorted(away)[-9:]


def test_filter_keeps_levels():
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(0, 1 << 63, 50_000, dtype=np.uint64))
    counts = rng.geometric(0.3, len(keys)) ** 3
    parts = list(lm_scoring.build_segments(7, np.repeat(keys, 2), np.repeat(counts, 2)))
    found = lm_scoring.LevelFilter(7, np.array([p[0] for p in parts]), np.array([len(p[1]) for p in parts]),
                                   np.concatenate([p[1] for p in parts])).levels(keys)
    true = np.searchsorted(lm_scoring.LEVELS, 2 * counts, side="right")
    assert (found >= true).all() and (found == true).mean() > 0.95


def test_keys_travel_in_few_bytes():
    import zlib

    rng = np.random.default_rng(4)
    keys = lm_scoring.distinct(np.repeat(rng.integers(0, 1 << 63, 200_000, dtype=np.uint64), 2))
    blocks = [lm_scoring.as_steps(keys[part]) for _, part in lm_scoring.by_segment(keys, 5)]
    assert np.array_equal(np.concatenate(lm_scoring.from_steps(lm_scoring.pa.array(blocks))), keys)
    assert sum(len(zlib.compress(block, 1)) for block in blocks) < 6.5 * len(keys)


def test_both_ways_give_the_same_probabilities(docs):
    model = lm_scoring.learn_word_pairs(docs)
    one, other = (by_row(lm_scoring.score_texts(docs, model, filter_bytes=size).collect(),
                         lambda r: (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6))) for size in (1 << 30, 0))
    assert one == other


def test_probabilities_of_nothing(docs, none):
    model = lm_scoring.learn_word_pairs(none)
    assert {r.base_score for r in lm_scoring.score_texts(docs, model).collect()} == {0.0}
    assert lm_scoring.score_texts(none, model).count() == 0


@pytest.mark.parametrize("queries_at_once,docs_at_once", [(5_000, 1 << 15), (3, 10)])
def test_search_ranks_all_documents(spark, docs, rows, none, monkeypatch, queries_at_once, docs_at_once):
    monkeypatch.setattr(lexical_search, "DOCS_AT_ONCE", docs_at_once)
    long_query = " ".join(dict.fromkeys(" ".join(r[1] or "" for r in rows[:3]).split()))
    items = [(0, rows[3][1]), (1, "É straße"), (2, None), (3, "nothing-of-this qqqq"), (4, long_query), (5, rows[0][1]), (5, rows[0][1]),
             (None, "a a a")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    low = [(r[0], Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(r[1])))) for r in rows]
    held = [(i, c, sum(c.values())) for i, c in low if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    want = []
    for item, text in dict.fromkeys(items):
        asked = Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        scores = []
        for doc, c, n in held:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, k in asked.items() if t in c)
            scores += [(-score, doc is None, doc)] if score else []
        want += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:20], 1)]
    got = lexical_search.search(docs, queries, queries_at_once=queries_at_once).collect()
    assert by_row(got, tuple) == by_row(want, tuple)
    assert lexical_search.search(none, queries).count() == lexical_search.search(docs, queries.filter("false")).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(os.path.splitext(packing.vocabulary())[0] + ".json")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=token_alignment.pieces())


def alignment(text, tokenizers):
    """Ids of both vocabularies, linked pairs and groups, by walking along both token lists."""
    from tokenizers import pre_tokenizers
    first, second = tokenizers
    whole = (" " + (text or "")).encode()
    a, b = first.encode(whole.decode(), add_special_tokens=False).ids, second.encode(text or "")
    printable = [c for c in range(256) if 33 <= c < 127 or 161 <= c < 256 and c != 173]
    signs = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    assert set(signs) == set(pre_tokenizers.ByteLevel.alphabet())
    spelled_a = [bytes(signs[c] for c in first.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
    if not text or b"".join(spelled_a) != whole or b"".join(spelled_b) != whole:
        return [], [], [], []
    links, groups, i, j, at_a, at_b, start = [], [], 0, 0, len(spelled_a[0]), len(spelled_b[0]), (0, 0)
    while True:
        links.append((a[i], b[j]))
        first_ends, second_ends = at_a <= at_b, at_b <= at_a
        i, j = i + first_ends, j + second_ends
        if first_ends and second_ends:
            groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
            start = i, j
            if i == len(a):
                return a, b, links, groups
        at_a += len(spelled_a[i]) if first_ends else 0
        at_b += len(spelled_b[j]) if second_ends else 0


@pytest.mark.parametrize("pairs_at_once", [token_alignment.PAIRS_AT_ONCE, 200])
def test_alignment_of_vocabularies(docs, rows, none, tokenizers, pairs_at_once):
    aligned = [(r[0], *alignment(r[1], tokenizers)) for r in rows]
    counts = Counter(link for r in aligned for link in r[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = [(i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, a, b, links, groups in aligned]
    options = packing.vocabulary(), token_alignment.pieces()
    got = token_alignment.align_vocabularies(docs, *options, pairs_at_once=pairs_at_once).collect()
    assert by_row(got, tuple) == by_row(want, tuple)
    assert token_alignment.align_vocabularies(none, *options).count() == 0


def test_perfect_hash_numbers_without_gaps():
    keys = np.unique(np.random.default_rng(4).integers(0, 1 << 40, 30_000))
    index = token_alignment.PerfectHash.build(keys)
    assert sorted(index.numbers(keys)) == list(range(len(keys)))


@pytest.mark.parametrize("text", [" " * 2_000_000, "\t" * 2_000_000, "a" + "\n" * 2_000_000 + "b", " \n" * 1_000_000 + "end"])
def test_long_white_space_is_tokenised(text):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.splitext(packing.vocabulary())[0] + ".json")
    assert packing.encoder(packing.vocabulary())(text) == whole.encode(text, add_special_tokens=False).ids
