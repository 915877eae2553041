"""Queries that run each corpus operator on a directory of tables with its production parameters.

The tables are `<data_dir>/<name>.parquet`: `documents` (doc_id, text), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role,
text). Token ids, payloads and span-deduplicated texts are reported as digests.
"""

import os
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from snaptrail.llm import (
    bpe,
    chat,
    decontamination,
    line_dedup,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
)
from snaptrail.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 8
HELD_OUT_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, split into questions and answers."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def load_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the corpus tokenizer from `folder`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Tokenizer(Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, load_tokenizer(), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and report which item it matches."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.flag_contaminated(docs, read_benchmark(spark, data_dir))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch WARC archives, then read them back and summarise each payload."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.describe_payloads(warc.read_archives(spark, archive_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_copy_groups(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with a fifth of the ids held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating exact duplicates."""
    docs = read_table(spark, data_dir, "documents")
    content = coalesce("text", lit("")).cast("binary")
    size = length(content).cast("bigint") + 1
    doc_sizes = docs.select(
        "doc_id", size.alias("size"), crc32(content).alias("text_crc32")
    )
    return sharding.assign_shards(
        doc_sizes, sharding.link_exact_duplicates(docs), SHARDS
    ).selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each turn into segments with loss flags, and check its order within the conversation."""
    return chat.segment_turns(read_table(spark, data_dir, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Render conversations, then hash the turns and loss text parsed back from the output."""
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return (
        chat.render_conversations(turns)
        .withColumn("turns", chat.parse_turns(col("text")))
        .withColumn("learned", chat.extract_loss_text(col("segments")))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
            length("learned").cast("bigint").alias("loss_chars"),
            sha2("learned", 256).alias("loss_sha256"),
            length("text").cast("bigint").alias("formatted_chars"),
            "valid",
            "complete",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur in earlier documents and return per-document removal statistics."""
    return suffix_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and whether it is kept."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = quality.assess_quality(
        read_table(spark, data_dir, "documents"), report=metric_names
    )
    metrics = quality.DocMetrics({name: col(name) for name in metric_names})
    base_failed = reduce(or_, (rule.fails(metrics) for rule in quality.BASE_RULES))
    return assessed.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )
