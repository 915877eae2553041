"""Tests for the corpus CLI."""

import pytest
from pyspark.errors import AnalysisException

from snaptrail.llm.cli import JOBS, main
from tests.support import to_multiset, table


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    # Synthetic turns.
    turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (2, 0, "assistant", "Unasked"),
    ]
    schema = "conv_id BIGINT, turn INT, role STRING, text STRING"
    table(spark, schema, turns).write.parquet(f"{tmp_path}/conversations.parquet")
    args = ["chat_segments", str(tmp_path), f"{tmp_path}/segments"]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    output_df = spark.read.parquet(args[-1]).selectExpr("segments[1].text", "in_order")
    assert to_multiset(output_df) == to_multiset(
        [("Hi", True), ("Hello", True), ("Unasked", False)]
    )
