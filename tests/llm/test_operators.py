"""Corpus operators against brute-force versions, on rows made up for the tests."""

import math
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from portflow.llm import decontamination, language_id, line_quality, simhash_dedup, source_mixing, token_packing, vector_search, warc
from portflow.llm.substring_dedup import dedup_substrings
from portflow.llm.token_counts import count_tokens
from portflow.llm.token_parts import default_model

WORDS = [f"w{i}é" for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with shared passages, copies, odd white space, a null, a repeated row and clashing column names."""
    rng = random.Random(1)
    shared = [" ".join(rng.choices(WORDS, k=rng.choice([9, 14, 30]))) for _ in range(6)]
    texts = ["\n".join([" ".join(rng.choices(WORDS, k=rng.randrange(25))), rng.choice(shared), " ".join(rng.choices(WORDS, k=rng.randrange(9)))])
             for _ in range(120)]
    texts += [None, "", "  \t\n ", texts[3], texts[3], texts[3].upper(), " ".join(WORDS * 2000), "one", "a  b ▁ c "]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, id string, found int")


def _texts(docs):
    return sorted({(r.doc_id, r.text or "") for r in docs.collect()})


def test_substring_dedup_equals_brute_force(docs):
    first, want = {}, {}
    for i, text in _texts(docs):
        words = text.encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        want[i] = (len(words), b" ".join(w for w, g in zip(words, gone) if not g).decode(), sum(gone))
    got = dedup_substrings(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_words, r.text, sum(s.end - s.start for s in r.removed)) for r in got} == want
    assert sum(w[2] for w in want.values()) > 500
    assert dedup_substrings(docs.limit(0)).count() == 0


def test_simhash_groups_equal_brute_force(docs):
    prints = {}
    for i, text in _texts(docs):
        words = text.encode().lower().split()
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(r, 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_tokens_equal_the_library_and_packing_is_lossless(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=default_model())
    want = {i: model.encode(t) for i, t in _texts(docs)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()} == {i: len(t) for i, t in want.items()}
    segments = {}
    for r in token_packing.pack_tokens(docs.dropDuplicates(["doc_id"]), length=256).collect():
        tokens, positions = np.frombuffer(r.tokens, np.uint16), np.frombuffer(r.positions, np.uint16)
        assert len(tokens) == len(positions) == 256 and r.cu_seqlens[-1] == r.n_tokens
        for a, b, doc, at in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_offsets):
            segments[doc, at] = tokens[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    got = {}
    for (doc, _), tokens in sorted(segments.items()):
        got.setdefault(doc, []).extend(tokens)
    assert got == {i: t + [2] for i, t in want.items() if t}


def test_best_fit_takes_the_tightest_row():
    row, place, rows = token_packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert rows == 2 and row[0] == row[2] and row[1] == row[3] == row[4] and place[2] == 6


@pytest.mark.parametrize("broadcast", [0, 10_000])
def test_mix_follows_the_poisson_distribution(spark, monkeypatch, broadcast):
    monkeypatch.setattr(source_mixing, "BROADCAST_SOURCES", broadcast)
    docs = spark.range(20_000).select("id", F.when(F.col("id") % 4 > 0, "a").alias("source"), F.lit(1).alias("times"))
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    times = [r["count"] for r in mixed.where("source is null").groupBy("id").count().collect()]
    for k in range(1, 5):  # 5,000 documents at a mean of 2
        assert abs(times.count(k) / 5000 - math.exp(-2) * 2 ** k / math.factorial(k)) < 0.03
    assert source_mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_decontamination_finds_reparameterised_questions(spark):
    items = spark.createDataFrame([(1, "Anna Smith has 12 apples and gives 12 of them to Ben, who lives 3 km away. How many apples does Anna keep?"),
                                   (2, "a short item"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Quiz. Clara has 7 apples and gives 7 of them to Dan, who lives 9 miles away. How many apples does Clara keep? End"),
        (2, "Clara has 7 apples and gives 8 of them to Dan, who lives 9 miles away. How many apples does Eve keep?"),
        (3, "here a short ITEM stands"), (4, None), (5, "nothing of the kind"), (5, "nothing of the kind")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, items).collect()} == {(1, 1), (3, 2)}
    assert decontamination.find_benchmark_items(docs, items.limit(0)).count() == 0


def _leaks(spark, texts, items):
    frames = [spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for name, x in (("doc_id", texts), ("item_id", items))]
    return {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(*frames).collect()}


def test_decontamination_ignores_capitals(spark):
    items = ["Every Monday Paul walks. Then Mary runs. Later Große Hunde bark. Soon Ivan sleeps. Often Olga sings.",
             "Каждый день Иван читает. Потом Ольга поёт. Вечером Пётр спит."]
    assert _leaks(spark, [f(t) for t in items for f in (str.lower, str.upper)], items) == {(0, 0), (1, 0), (2, 1), (3, 1)}


def test_decontamination_finds_quotes_of_long_items(spark):
    words = [a + b for a in "bdfgklmn" for b in "aeiou"]
    assert _leaks(spark, [f"before it {' '.join(words[9:9 + n])} after it" for n in (12, 13)], [" ".join(words)]) == {(1, 0)}


def test_decontamination_ignores_what_several_items_share(spark):
    words = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    rule = "read the text below and choose the one answer that fits it best of all"
    items = [f"{rule} {' '.join(words[:25])}", f"{rule} {' '.join(words[25:50])}"]
    assert _leaks(spark, [f"Please {rule} now.", f"so {' '.join(words[2:17])} ends", items[1]], items) == {(1, 0), (2, 1)}


def test_decontamination_keeps_windows_beside_a_conflict(spark):
    item = "Anna Smith has 12 apples and gives 12 of them to Ben, who lives 3 km away. How many apples does Anna keep?"
    other = "Clara has 7 apples and gives 8 of them to Dan, who lives 9 miles away. How many apples does Clara keep?"
    assert _leaks(spark, [other], [item]) == {(0, 0)}


def test_decontamination_finds_exact_copies_of_numbers_and_names(spark):
    items = ["Compute 12 + 35 * 4 - 7", "Anna 1, Ben 2, Olga 3, Paul 4, Ivan 5"]
    texts = [f"Exercise: {items[0]} = ?", "Exercise: Compute 13 + 35 * 4 - 8", f"list: {items[1]}.", "list: Eve 1, Dan 2, Una 3, Tom 4, Kim 5."]
    assert _leaks(spark, texts, items) == {(0, 0), (2, 1)}


def test_nearest_vectors_reach_the_brute_force_ones(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:900] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 1500, 20):
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != query][:5]
        hits += len(set(best) & {r.vec_id for r in got if r.query_id == query})
    assert len(got) == 75 * 5 and hits >= 0.9 * 375
    assert vector_search.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_vectors_of_unequal_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8000, 64))
    vectors[17] *= 20
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 40 == 0).collect()}
    scores = vectors[::40] @ vectors.T
    scores[np.arange(200), np.arange(0, 8000, 40)] = -np.inf
    best = {(40 * q, int(i)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for i in row}
    assert len(got) == len(best) and len(got & best) >= 0.95 * len(best), len(got & best) / len(best)


def test_warc_round_trip(spark, scratch_dir):
    pages = [(1, "http://a b\n", "x"), (2, None, None), (3, "u", ""), (4, "u", "x"), (5, "u", "é" * (9 << 20)), (6, "u", "z\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w")
    got = {r.name: r for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()}
    assert all(r.sound for r in got.values())
    assert {n: r.refers_to for n, r in got.items() if r.kind == "revisit"} == {"urn:page:3": "urn:page:2", "urn:page:4": "urn:page:1"}
    for page, _, html in pages:
        record = got[f"urn:page:{page}"]
        assert record.payload_bytes == len((html or "").encode())
        assert record.kind == "revisit" or bytes(record.payload) == (html or "").encode()


def test_archives_end_by_bytes(spark, scratch_dir):
    rng = random.Random(6)
    pages = [(i, None, rng.randbytes(rng.choice([10, 4000, 30_000])).hex()) for i in range(150)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame.coalesce(1), f"{scratch_dir}/w", archive_bytes=800_000)
    sizes = [os.path.getsize(f"{scratch_dir}/w/{n}") for n in os.listdir(f"{scratch_dir}/w") if n.startswith("part")]
    assert len(sizes) > 2 and max(sizes) <= 800_000
    assert {r.name: bytes(r.payload).decode() for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()} == {f"urn:page:{i}": t for i, _, t in pages}
    warc.write_archives(frame.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_line_quality_tells_held_out_junk(spark):
    rng = random.Random(4)
    good = lambda: "\n".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(4))
    bad = lambda: "Home.\n" + "\n".join(" ".join(w.upper() + "!!" for w in rng.choices(WORDS[:4], k=12)) for _ in range(4))
    texts = [good() if i % 2 else bad() for i in range(200)]
    model = line_quality.fit_lines(pa.array(texts[:100]), np.arange(100) % 2)
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts[100:] + ["", None])], "doc_id long, text string")
    scores = [r.score for r in frame.orderBy("doc_id").select(line_quality.quality_score(model, "text").alias("score")).collect()]
    assert all((s >= 0.7) == bool(i % 2) for i, s in enumerate(scores[:100])) and all(0 <= s <= 1 for s in scores)


def test_line_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    sizes, moves = [4, 1, 6, 2], rng.normal(size=(2, 2))
    offsets = np.append(0, np.cumsum(sizes))
    good = rng.normal(size=offsets[-1])
    chances, pairs = np.zeros(len(good)), np.zeros((2, 2))
    for first, end in zip(offsets, offsets[1:]):
        labellings = list(product((0, 1), repeat=end - first))
        steps = [list(zip(labels, labels[1:])) for labels in labellings]
        weights = np.exp([good[first:end] @ labels + sum(moves[step] for step in taken) for labels, taken in zip(labellings, steps)])
        for weight, labels, taken in zip(weights / weights.sum(), labellings, steps):
            chances[first:end] += weight * np.array(labels)
            for step in taken:
                pairs[step] += weight
    found = line_quality._marginals(good, moves, offsets)
    np.testing.assert_allclose(found[0], chances)
    np.testing.assert_allclose(found[1], pairs)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    prototypes = language_id.learn_prototypes(docs.where(~language_id.is_held_out()))
    test = docs.where(language_id.is_held_out())
    right = language_id.identify_languages(test, prototypes).join(test, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.97 * test.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_languages(odd, prototypes).collect()} == {("und", 0.0)}


def test_letters_beyond_the_basic_plane_have_a_language(spark):
    docs = spark.createDataFrame([(1, "𐐨𐑉𐐪𐑋𐐲𐑌 𐐺𐐳𐐿", "eng"), (2, "один два три", "rus")], "doc_id long, text string, lang string")
    got = language_id.identify_languages(docs, language_id.learn_prototypes(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "eng", 2: "rus"}


def test_languages_of_other_alphabets(spark):
    """Languages made up for the test, two to an alphabet, that use the same letters in other sequences."""
    rng = random.Random(6)
    texts = []
    for first, size in ((0x430, 32), (0x5D0, 27), (0x621, 26), (0x905, 50), (0x3B1, 17), (0x4E00, 3000), (0xAC00, 3000)):
        for half in range(2):
            words = ["".join(chr(first + rng.randrange(size)) for _ in range(rng.randint(2, 5))) for _ in range(150)]
            texts += [(" ".join(rng.choices(words, k=60)), f"{first:x}-{half}") for _ in range(30)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    learned, asked = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0")
    found = language_id.identify_languages(asked, language_id.learn_prototypes(learned)).join(asked, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * asked.count()


def test_profiles_equal_a_plain_sum_of_bound_vectors():
    signs = lambda c: 1 - 2 * np.unpackbits(language_id._letter_vectors()[ord(c) if c != " " else 0].view(np.uint8)).astype(int)
    text = "Ein ein, Жук!"
    symbols = " ein ein жук "
    total = sum(np.roll(signs(a), 128) * np.roll(signs(b), 64) * signs(c) for a, b, c in zip(symbols, symbols[1:], symbols[2:]))
    np.testing.assert_allclose(language_id._profile(text), total / np.linalg.norm(total), atol=1e-6)


def test_no_documents_have_no_language(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.learn_prototypes(none) == {} and language_id.identify_languages(none, {}).count() == 0
    some = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.identify_languages(some, {}).collect()] == ["und"]


def test_near_duplicate_groups_are_joined_without_a_broadcast(spark):
    """Fingerprints and links grow with the documents, so no process may gather them, however few they are here."""
    docs = spark.createDataFrame([(i, f"made up text number {i % 4} for this test") for i in range(20)], "doc_id long, text string")
    groups = simhash_dedup.near_duplicate_groups(docs)
    assert {r.component_id for r in groups.collect()} <= {0, 1, 2, 3}
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_are_dropped_without_a_broadcast(spark):
    docs = spark.createDataFrame([(i, f"made up text number {i % 4} for this test") for i in range(20)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert len(kept.collect()) <= 4
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
