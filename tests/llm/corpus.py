"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row copy digest fingerprint size shard slot kept removed ids score key".split()
)

Doc = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words. Texts from different seeds share no phrase."""
    rng = Random(seed)
    syllables = "ka lo mi ré su ta ne vo zi ßa ño pe ur dy".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def make_docs_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Build a three-partition DataFrame of `docs`, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        table(spark, "doc_id BIGINT, text STRING", docs).repartition(3)
    )


EDGE_CASE_DOCS: list[Doc] = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r"),
    (904, "One"),
    (905, "ÉÉ Two words\x00 😀 漢字かな"),
    (906, generate_text(906, 40)),
    (906, generate_text(906, 40)),
    (906, generate_text(907, 60)),
    (None, generate_text(906, 40)),
    (None, generate_text(908, 30)),
    (None, None),
    (-5, generate_text(909, 15)),
    (2**63 - 1, generate_text(909, 15)),
    (910, "\n".join(generate_text(910 + line, 400) for line in range(50))),
    (911, "x" * 70_000),
]
