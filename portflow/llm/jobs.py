"""The corpus operators applied to the tables of one folder.

Every job takes ``(spark, root)`` like those of ``portflow.plans`` and works on
whole tables: ``documents``, ``labels``, ``benchmark``, ``pages``,
``embeddings`` and ``conversations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.llm.bin_packing import pack_sequences
from portflow.llm.decontamination import find_benchmark_items
from portflow.llm.language_id import identify_languages, is_held_out, learn_prototypes
from portflow.llm.lexical_search import search
from portflow.llm.line_quality import learn_quality, quality_score
from portflow.llm.prefix_trie import prefix_trie
from portflow.llm.simhash_dedup import near_duplicate_groups
from portflow.llm.source_mixing import mix_sources, tempered_weights
from portflow.llm.substring_dedup import dedup_substrings
from portflow.llm.token_counts import count_tokens
from portflow.llm.token_packing import pack_tokens
from portflow.llm.vector_search import nearest_neighbours
from portflow.llm.warc import read_archives, write_archives
from portflow.session import read_table, work_dir

GOOD_SCORE = 0.7
CONTEXT_TOKENS = 4096


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 13-word passages that earlier documents have."""
    cut = dedup_substrings(read_table(spark, root, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated so that each source's share follows the square root of its size."""
    docs = read_table(spark, root, "documents")
    return mix_sources(docs, tempered_weights(docs))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's record."""
    path = work_dir(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_archives(spark, path, payloads=False).select(
        page("name").alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"),
        page("refers_to").alias("refers_to"), "sound")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack_tokens(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score; labels of held-out documents are not learned from."""
    docs = read_table(spark, root, "documents")
    model = learn_quality(docs, read_table(spark, root, "labels").where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    return count_tokens(read_table(spark, root, "documents")).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, as 16 hexadecimal digits, and its group of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language; languages of held-out documents are not learned from."""
    docs = read_table(spark, root, "documents")
    prototypes = learn_prototypes(docs.where(~is_held_out()))
    return (identify_languages(docs, prototypes).withColumn("held_out", is_held_out())
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document, or each piece of a long one, in sequences of 2,048 tokens."""
    packed = pack_sequences(read_table(spark, root, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of conversations that continue the first turns of every fifth one.

    Conversation ``c`` starts with up to eight turns of ``c - c % 5``, their number drawn from a hash of its id.
    """
    turns, conv = read_table(spark, root, "conversations"), F.col("conv_id")
    drawn = F.crc32(conv.cast("string").cast("binary")) % 9
    plan = turns.select("conv_id", (conv - conv % 5).alias("head_id"), drawn.alias("n_head")).distinct()
    return prefix_trie(turns, plan)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by the weight of shared terms."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
