"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from snaptrail.llm import bpe, decontamination, line_dedup, quality, simhash
from snaptrail.llm.queries import load_tokenizer, read_benchmark, read_table
from snaptrail.llm.staging import stage_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. IDs are ignored."""
    return quality.drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute `n_chars`.

    Documents that lose all their words are dropped, as are duplicate rows with the same ID and
    text. Null IDs sort last, and null or empty texts pass through unchanged.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest ID in each group (nulls last).

    Null and empty texts are treated as duplicates of each other.
    """
    return simhash.drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap the benchmark in `sf_dir`. Null texts are kept; IDs are ignored."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, `n_tokens` and the SHA-256 of the decoded text.

    Null and empty texts produce no tokens.
    """
    return bpe.encode(docs, load_tokenizer(), round_trip=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared directory and released once the next
    stage's output has been written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage_fn = STAGES[num_stages - 1]
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
