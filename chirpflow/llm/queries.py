"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.common import read_corpus
from chirpflow.llm.exact_dedup import exact_duplicates
from chirpflow.llm.fingerprint import compare_with_neighbours
from chirpflow.llm.html_text import main_text
from chirpflow.llm.license_notices import license_notices
from chirpflow.llm.line_dedup import drop_repeated_lines
from chirpflow.llm.mixing import mix_sources
from chirpflow.llm.near_dedup import near_duplicates
from chirpflow.llm.packing import pack_along_curve
from chirpflow.llm.repeated_text import drop_repeated_text
from chirpflow.llm.token_alignment import align_tokenizers
from chirpflow.llm.toxicity import fit_toxicity, toxicity_score
from chirpflow.llm.warc import measured_payloads, read_archive, write_archive
from chirpflow.llm.whitening import fit_whitening, whiten
from chirpflow.session import fresh_dir


def exact_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the copy that stays, the number of equal texts and the text's digest."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_duplicates(docs, carry=["doc_id", "text_sha256"]).select(
        "row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens over all documents, one row per piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_along_curve(read_corpus(spark, data_dir), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read_corpus(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text(read_corpus(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def fingerprint_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and its neighbour."""
    compared = compare_with_neighbours(read_corpus(spark, data_dir))
    return compared.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of a document in a mixture of sources with tempered weights."""
    docs = read_corpus(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "row.source", "weight", "pass", "place")


def warc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, with the size and digest of each payload."""
    folder = fresh_dir(spark, "archive")
    write_archive(read_corpus(spark, data_dir, "pages"), folder)
    return measured_payloads(read_archive(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, at a shingle overlap of 0.8 or more."""
    return near_duplicates(read_corpus(spark, data_dir))


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed from every document as later copies, and the digest of what is left."""
    return drop_repeated_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "n_runs", F.sha2("text", 256).alias("kept_sha256"))


def repeated_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document because an earlier one holds them."""
    return drop_repeated_text(read_corpus(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or grants by a notice, misspelled ones included."""
    return license_notices(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
        F.array_join("named_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score", "notices")


def token_alignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of two tokenizers laid over every document, their links weighed by the whole corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_corpus(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest directions of the table, scaled to variance one."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    model = fit_whitening(vectors, components=4, scale=256)
    explained = [] if model is None else model.explained.tolist()
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"),
                    F.lit(None if model is None else model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "i").alias("explained"),
                    F.lit(None if model is None else model.identity_error).cast("double").alias("identity_error")))
