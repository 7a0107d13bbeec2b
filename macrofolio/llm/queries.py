"""Queries that apply the operators to a corpus folder's tables with production settings.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` marks some
documents as ``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``; ``pages`` has ``page_id``
and ``url``. Each table is stored as ``<name>.parquet`` in the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from macrofolio.llm.bpe import encode_documents
from macrofolio.llm.embedding_dedup import link_embeddings
from macrofolio.llm.exact_dedup import normalize_for_dedup, mark_copies
from macrofolio.llm.jaccard import link_near_copies
from macrofolio.llm.language import fit_languages, identify_language
from macrofolio.llm.mixing import assign_cyclic_weights, plan_mix
from macrofolio.llm.sampling import sample_labelled
from macrofolio.llm.token_files import read_token_store, write_token_store
from macrofolio.llm.tokenizing import tokenizer_file
from macrofolio.llm.toxicity import MAX_TEXTS, fit_toxicity, score_toxicity
from macrofolio.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from macrofolio.operators.frames import create_literal_df
from macrofolio.sources.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id and normalized text hash."""
    digest = sha2(normalize_for_dedup(col("text")), 256).alias("text_sha256")
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", digest
    )
    return mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. A third is ``held_out`` from training for evaluation."""
    held_out = _is_in_fold(1, of=3)
    docs = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    model = fit_toxicity(sample_labelled(docs, labels, "toxic", MAX_TEXTS))
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 75% of their five-word shingles."""
    return link_near_copies(read_corpus_table(spark, folder, "documents"))


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back each one's position and checksum."""
    store_path = output or new_scratch_path(spark)
    docs = read_corpus_table(spark, folder, "documents")
    write_token_store(docs, store_path, tokenizer_file(TOKENIZER, tokenizers), END_ID)
    stored = read_token_store(spark, store_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a corpus-sized mix with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_corpus_table(spark, folder, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9."""
    return link_embeddings(read_corpus_table(spark, folder, "embeddings"))


def token_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    encoded = encode_documents(
        docs, tokenizer_file(TOKENIZER, tokenizers), round_trip=True
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every page's URL against ``URL_RULES``. Unmatched URLs are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_corpus_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language. A quarter is ``held_out`` from training for evaluation."""
    held_out = _is_in_fold(2, of=4)
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_language(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
