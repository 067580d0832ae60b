"""Sequence packing, prefix tries and ranked search against brute-force versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from portflow.llm import bin_packing, lexical_search, prefix_trie
from portflow.llm.part_memory import PartMemory


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with odd white space, capitals, special strings, a null, a repeated row and clashing column names."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=3)) for _ in range(60)]
    texts = [" ".join(rng.choices(words, weights=range(1, 61), k=rng.randrange(1, 90))) for _ in range(80)]
    texts += [None, "", " \n\t ", "12 !?", texts[0].upper(), "x<|endoftext|> Y<|ENDOFTEXT|>\x1cz Ünder_score İ", " ".join(words * 40), "漢字仮名" * 50]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, length int, query string").repartition(3)


def test_fullest_combination_equals_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        lengths = [rng.randrange(1, 30) for _ in range(9)]
        used = bin_packing.fullest_combination(Counter(lengths), 40)
        best = max(sum(c) for n in range(10) for c in combinations(lengths, n) if sum(c) <= 40)
        assert sum(n * k for n, k in used.items()) == best and not used - Counter(lengths)


def test_every_piece_has_a_place_of_its_own():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 65, 5000)
    plan = bin_packing.plan_sequences(Counter(lengths.tolist()), 64)
    rank = np.array([np.count_nonzero(lengths[:i] == n) for i, n in enumerate(lengths)])
    taken = defaultdict(list)
    for length, sequence, offset in zip(lengths, *plan.place(lengths, rank)):
        taken[sequence].append((offset, length))
    assert sorted(taken) == list(range(plan.n_sequences))
    for pieces in taken.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert plan.n_sequences <= 1.01 * max(lengths.sum() / 64, np.count_nonzero(lengths > 32))


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_packed_tokens_are_those_of_the_library(spark, docs, monkeypatch, broadcast):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bin_packing, "MAX_BROADCAST_COUNTS", broadcast)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bin_packing.DEFAULT_TOKENIZER))
    want = Counter((r.doc_id, *model.encode(r.text or "", add_special_tokens=False).ids, 0) for r in docs.collect())
    pieces, sequences = defaultdict(list), defaultdict(int)
    packed = bin_packing.pack_sequences(docs, capacity=100).collect()
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert r.start == 100 * r.piece and r.length == len(r.tokens) // 4
        pieces[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
        sequences[r.sequence_id] += r.length
    repeated = docs.count() - 1 - 1  # the last document is there twice, so its pieces alternate
    assert {(d, *ids) for d, ids in pieces.items() if d != repeated} == {w for w in want if w[0] != repeated}
    assert sum(sequences.values()) == sum((len(w) - 1) * n for w, n in want.items()) and max(sequences.values()) <= 100
    assert bin_packing.pack_sequences(docs.limit(0)).count() == 0


def test_odd_words_have_the_tokens_of_the_library():
    from tokenizers import Tokenizer

    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], bin_packing.DEFAULT_TOKENIZER), random.Random(1)
    texts = ["".join(rng.choices("aabcdeéßÿ÷öÖµ'.,!sStT09 \n中ñ<|>", k=rng.randint(0, 40))) for _ in range(5000)]
    found = bin_packing._encoder(path)([bin_packing.split_words(t) for t in texts])
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b"".join(parts), "<u4").tolist() for parts in found] == [w.ids for w in want]


def test_long_parts_are_not_remembered():
    asked = []
    memory = PartMemory(lambda parts: [asked.append(p) or len(p) for p in parts], limit=2000, longest=5)
    for _ in range(2):
        assert memory([["ab", "x" * 9, "ab"], []]) == [[2, 9, 2], []]
    assert Counter(asked) == {"ab": 1, "x" * 9: 2}
    for n in range(50):
        memory([[str(n)]])
    assert len(memory.known) < 12


def _trie(turns, plan):
    """The trie of rebuilt conversations, with their texts."""
    rebuilt = {c: tuple(turns.get(head, [])[:n] + turns.get(c, [])[n:]) for c, head, n in plan}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in rebuilt.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in sorted(members[path]) if len(rebuilt[c]) == len(path))
        rows[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                      sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
        if path:
            children[path[:-1]].append(path)
    return sorted(rows.values())


@pytest.mark.parametrize("prime", [prefix_trie.PRIME, 100_003])
def test_trie_equals_brute_force(spark, prime):
    """With the small prime some fingerprints agree by chance, which must be noticed and mended."""
    rng = random.Random(5)
    turns = [(c, None if t == 0 else t, rng.choice([None, "user"]), rng.choice(["a", "é", None, "b" * 9])) for c in range(60) for t in range(rng.randrange(6))]
    turns += [(7, 3, "user", "again"), (7, 3, "user", "again")] + [(70, t, "user", "long") for t in range(150)] + [(None, 1, "user", "x")]
    plan = [(c, c - c % 4, rng.randrange(5)) for c in sorted({t[0] for t in turns if t[0] is not None})] + [(99, 98, 2)]
    stored = defaultdict(list)
    for conv, *_, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        stored[conv].append((role or "", text or ""))
    frame = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    got = prefix_trie.prefix_trie(frame, spark.createDataFrame(plan, "conv_id long, head_id long, n_head long"), prime)
    assert sorted(map(tuple, got.collect())) == _trie(stored, plan)
    if prime == prefix_trie.PRIME:
        as_stored = sorted(map(tuple, prefix_trie.prefix_trie(frame).collect()))
        assert as_stored == _trie(stored, [(c, c, 0) for c in stored])
        assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0


def _ranked(docs, items, k):
    term = re.compile("[^" + re.escape("".join(map(chr, set(range(128)) - set(map(ord, string.ascii_letters + string.digits))))) + "]+")
    low = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    times = {d: Counter(term.findall((t or "").translate(low))) for d, t in docs}
    size = {d: sum(c.values()) for d, c in times.items()}
    n, total, held = sum(map(bool, size.values())), sum(size.values()), Counter(t for c in times.values() for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for d, c in times.items():
            factor = 100 - 25 + 25 * size[d] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * factor))
                        for t in term.findall((text or "").translate(low)) if t in c)
            scores += [(-score, d)] if score > 0 else []
        rows |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_search_equals_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)  # several blocks of queries
    monkeypatch.setattr(lexical_search, "CELLS_PER_TERM", 1)  # many terms share a cell
    unique = docs.dropDuplicates(["doc_id"])
    texts = [(r.doc_id, r.text) for r in unique.collect()]
    items = [(i, texts[3 * i][1]) for i in range(12)] + [(20, None), (21, "nowhere ..."), (22, "İ under score 12 12 漢字仮名")]
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    assert {tuple(r) for r in lexical_search.search(unique, queries, k=5).collect()} == _ranked(texts, items, 5)
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
