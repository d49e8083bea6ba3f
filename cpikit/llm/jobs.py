"""The text operators applied to the stored tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpikit.llm import hamming_search, license_scan, main_text, near_duplicates, packing, quality_rules, ranked_search, repeated_spans, shared_passages, source_mix, token_counts, vector_codes, web_archive
from cpikit.llm.common import read
from cpikit.session import cut_lineage, work_path


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    judged = quality_rules.judge(read(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_chars"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements found in every document."""
    return license_scan.scan(read(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Unigram token count of every document.

    ``vocabulary`` is a sentencepiece model file; by default piece_bpe_32k.model
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read(spark, data_dir, "documents"), token_counts.load_vocabulary(path))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = source_mix.mix(read(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("epochs")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "epochs")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and return the merged index."""
    path = work_path(spark, "archives")
    web_archive.write_archives(read(spark, data_dir, "pages"), path)
    merged = web_archive.merge_index(web_archive.read_index(spark, path))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest codes of every embedding whose id is divisible by 100."""
    codes = hamming_search.sign_codes(read(spark, data_dir, "embeddings"))
    found = hamming_search.nearest(codes, codes.where(F.col("id") % 100 == 0), k=10)
    return found.withColumnsRenamed({"query_id": "query_vec_id", "id": "vec_id"})


def pack_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens.

    ``ranks`` is a rank file; by default byte_bpe_50k.tiktoken in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pieces(read(spark, data_dir, "documents"), packing.load_ranks(path))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack(digests, ["doc_id", "piece"])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur twice or more."""
    cut = repeated_spans.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    grouped = near_duplicates.group(read(spark, data_dir, "documents"), width=2)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code and error of every embedding, with the error of all that share its label."""
    codes, codebooks = vector_codes.compress(read(spark, data_dir, "embeddings"), carry=("label",))
    codes = cut_lineage(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label")


def remove_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the windows of 35 words that occur twice or more."""
    cut = shared_passages.remove_shared(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)
