"""The jobs over stored tables and the stages of the pipeline: their columns, and one row for each row they must report."""

import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from portflow.llm import jobs

from ..conftest import sf_dir

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return sf_dir(request.param)


def _rows(root, table, *columns):
    return list(zip(*(c.to_pylist() for c in pq.read_table(os.path.join(root, f"{table}.parquet"), columns=list(columns)).columns)))


@pytest.mark.parametrize("job, columns", [
    (jobs.repeated_passages, ["doc_id", "n_words", "n_removed", "kept_sha256"]),
    (jobs.document_quality, ["doc_id", "held_out", "score", "predicted"]),
    (jobs.document_tokens, ["doc_id", "n_bytes", "n_tokens", "over_limit"]),
    (jobs.near_duplicates, ["doc_id", "fingerprint", "component_id"]),
    (jobs.document_languages, ["doc_id", "held_out", "lang_pred", "score"]),
])
def test_jobs_report_each_document(spark, root, job, columns):
    result = job(spark, root)
    assert result.columns[:len(columns)] == columns
    assert sorted(r.doc_id for r in result.select("doc_id").collect()) == sorted(d for d, in _rows(root, "documents", "doc_id"))


def test_kept_text_is_hashed_word_by_word(spark, root):
    texts = dict(_rows(root, "documents", "doc_id", "text"))
    whole = jobs.repeated_passages(spark, root).where("n_removed = 0").collect()
    assert whole
    for r in whole:
        words = WORDS.findall((texts[r.doc_id] or "").encode())
        assert (r.n_words, r.kept_sha256) == (len(words), hashlib.sha256(b" ".join(words)).hexdigest())


def test_pages_return_from_their_archives(spark, root):
    pages = {p: (h or "").encode() for p, h in _rows(root, "pages", "page_id", "html")}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in jobs.archived_pages(spark, root).collect()}
    assert got == {(p, len(h), *(("response", None) if first[h] == p else ("revisit", first[h]))) for p, h in pages.items()}


def test_sequences_hold_their_pieces_without_gaps(spark, root):
    places = {}
    for r in jobs.document_sequences(spark, root).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_stages_keep_columns_and_drop_what_they_find(spark, root):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}
    all_ids = ids(docs)
    stages = dict(corpus_pipeline.STAGES)
    rejected = {r.doc_id for r in jobs.benchmark_leaks(spark, root).select("doc_id").collect()}
    copies = ids(jobs.near_duplicates(spark, root).where("component_id < doc_id"))
    for name, gone in (("near_duplicates", copies), ("decontamination", rejected)):
        kept = stages[name](spark, docs, root)
        assert kept.columns == docs.columns and ids(kept) == all_ids - gone
    good = stages["quality"](spark, docs, root)
    assert good.columns == docs.columns and ids(good) < all_ids
    mixed = stages["source_mix"](spark, docs, root)
    assert mixed.columns == docs.columns and ids(mixed) <= all_ids


def test_pipeline_packs_only_documents_of_the_table(spark, root):
    packed = corpus_pipeline.run(spark, root)
    found = {r.doc for r in packed.select(F.explode("doc_ids").alias("doc")).collect()}
    assert found and found <= {d for d, in _rows(root, "documents", "doc_id")}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    """The tables of a folder without any row."""
    folder = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "benchmark", "pages", "embeddings", "conversations"):
        spark.read.parquet(os.path.join(sf_dir("sf0.001"), f"{table}.parquet")).limit(0).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    jobs.archived_pages, jobs.benchmark_leaks, jobs.benchmark_matches, jobs.document_languages, jobs.document_quality, jobs.document_sequences,
    jobs.document_tokens, jobs.near_duplicates, jobs.nearest_vectors, jobs.repeated_passages, jobs.source_mix, jobs.training_rows, corpus_pipeline.run])
def test_empty_tables_give_no_row(spark, empty_root, job):
    assert job(spark, empty_root).count() == 0


def test_no_conversation_leaves_the_root(spark, empty_root):
    assert jobs.conversation_trie(spark, empty_root).count() <= 1
