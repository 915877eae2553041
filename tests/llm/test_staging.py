"""Tests for the side effects of corpus operators on session config and the staging directory."""

from snaptrail.llm.staging import (
    ARROW_BATCH_BYTES_CONF,
    limit_arrow_batch_size,
    stage,
    stage_result,
)
from tests.support import local_path


def test_preserves_user_configured_arrow_batch_limit(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(ARROW_BATCH_BYTES_CONF, "1m")
    for session in (default_session, tuned_session):
        limit_arrow_batch_size(session)
    assert [
        session.conf.get(ARROW_BATCH_BYTES_CONF)
        for session in (default_session, tuned_session)
    ] == ["4m", "1m"]


def test_stage_result_cleans_up_intermediate_files_and_preserves_config(spark):
    original_conf = spark.conf.getAll
    intermediate_files = []

    def build_doubled_df():
        intermediate_df = stage(spark.range(3))
        intermediate_files.extend(map(local_path, intermediate_df.inputFiles()))
        return intermediate_df.selectExpr("2 * id AS id")

    assert sorted(stage_result(spark, build_doubled_df).collect()) == [(0,), (2,), (4,)]
    assert intermediate_files and not any(path.exists() for path in intermediate_files)
    assert spark.conf.getAll == original_conf
