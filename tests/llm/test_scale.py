"""Tests for query plans on a large corpus, where key tables are too big to broadcast."""

import re

import pytest

from snaptrail.llm import line_dedup, simhash
from snaptrail.operators import joins
from tests.llm.corpus import make_docs_df, generate_text
from tests.support import to_multiset, configured

LINE = generate_text(1, 400)
DOCS = [(1, LINE), (2, LINE), (3, generate_text(3, 30))]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize(
    "drop, hot_row, survivor",
    [
        (
            line_dedup.drop_repeated_lines,
            (7, f"new words\n{LINE} again"),
            (7, "new words"),
        ),
        (simhash.drop_near_copies, (None, None), (None, None)),
    ],
    ids=["lines", "documents"],
)
def test_drops_duplicate_rows_before_shuffling_text(
    spark, capsys, drop, hot_row, survivor
):
    deduped_df = drop(make_docs_df(spark, [*DOCS, *[hot_row] * 300])).select(
        "doc_id", "text"
    )
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning\(doc#.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert to_multiset(deduped_df) == to_multiset([DOCS[0], DOCS[2], survivor])
