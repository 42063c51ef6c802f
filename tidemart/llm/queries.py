"""The training-data operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the
whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemart.llm.collocations import collocations
from tidemart.llm.conversations import render_conversations
from tidemart.llm.licenses import NOTICES, find_licenses, license_texts
from tidemart.llm.mixing import mix
from tidemart.llm.near_duplicates import near_duplicate_groups
from tidemart.llm.ngram_join import similar_groups
from tidemart.llm.packing import pack
from tidemart.llm.rules import BASE, WEB_TEXT, passes, with_ledger
from tidemart.llm.scoring import score_texts
from tidemart.llm.secret_scan import find_secrets, train
from tidemart.llm.tokens import count_tokens
from tidemart.llm.vector_search import build_index, quantised, top_k
from tidemart.llm.whitening import whiten
from tidemart.sinks.scratch import Scratch
from tidemart.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table, with the columns and row order it is stored in."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_path(folder: str | None) -> str:
    """The word-end vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, data_dir), Scratch(spark))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-model and word-model scores of every document.

    A tenth of the documents, by a checksum of their ids, is held out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(documents(spark, data_dir), held_out, Scratch(spark))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the greatest inner product with every twentieth one."""
    scratch = Scratch(spark)
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = scratch.save(quantised(embeddings, "vec_id", "embedding"))
    index = scratch.save(build_index(vectors))
    return top_k(index, vectors.where(F.col("id") % 20 == 0), 20)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document, its failed rules and the verdict."""
    ledger = with_ledger(documents(spark, data_dir).select("doc_id", "text"))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures")
    return ledger.select(
        "doc_id", *[F.col(f"ledger.{name}").alias(name) for name in shown],
        (~passes(BASE)).alias("base_failed"), passes(WEB_TEXT).alias("kept"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer one continues, in chat format."""
    return render_conversations(spark.read.parquet(table_path(data_dir, "conversations")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's target."""
    mixed = mix(documents(spark, data_dir), Scratch(spark))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken, "copies")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096."""
    tokenizer = tokenizer_path(tokenizer_dir)
    return pack(documents(spark, data_dir), tokenizer, Scratch(spark))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the known shapes."""
    docs = documents(spark, data_dir)
    found = find_secrets(docs, train(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == F.lit(kind))).cast("long")

    known = F.filter("secrets", lambda s: s["kind"] != F.lit("random"))
    counts = [count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return count_tokens(documents(spark, data_dir), tokenizer_path(tokenizer_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a notice or the text of a common licence."""
    return find_licenses(documents(spark, data_dir), NOTICES + license_texts())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")), Scratch(spark))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return similar_groups(documents(spark, data_dir), Scratch(spark))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations(documents(spark, data_dir), Scratch(spark))
