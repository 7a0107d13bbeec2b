"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage writes its output to Parquet for the next to read, so an executor failure recomputes
at most part of one stage. All stages except the last preserve the input schema, including extra
columns. Stages accept nulls in any column, texts of any length, duplicate rows and empty tables;
see each stage's docstring for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from macrofolio.llm.bpe import encode_documents
from macrofolio.llm.exact_dedup import drop_copies
from macrofolio.llm.jaccard import drop_near_copies
from macrofolio.llm.language import drop_rejected, fit_languages
from macrofolio.llm.mixing import assign_cyclic_weights, mix_documents
from macrofolio.llm.queries import SOURCE_WEIGHTS, TOKENIZER, read_corpus_table
from macrofolio.llm.tokenizing import tokenizer_file
from macrofolio.sources.warehouse import Warehouse


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or match none of the languages in ``lang``.

    Rows with a null ``lang`` are excluded from training but are still filtered by their text.
    """
    return drop_rejected(docs, fit_languages(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group, plus all rows with no words or no id."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its weight. Rows with no words are dropped."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (no tokens for null text) and a hash of the decoded text."""
    return encode_documents(docs, tokenizer_file(TOKENIZER), round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on a corpus directory's ``documents`` table and return the final output.

    Stage tables are written to ``output``, by default a new directory in ``spark.checkpoint.dir``.
    """
    warehouse = Warehouse(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = warehouse.write(name, stage(spark, docs, sf_dir))
    return docs
