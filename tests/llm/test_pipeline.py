"""End-to-end corpus pipeline tests, checking that each stage affects the output."""

import corpus_pipeline
from snaptrail.llm.queries import load_tokenizer
from snaptrail.llm.staging import stage
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import table

# A synthetic benchmark item.
BENCHMARK_ITEM = f"{generate_text(70, 20)}? {generate_text(71, 6)}."
FOOTER = "Seen 12 times on this site"
LONG_TEXT = generate_text(4, 600)
DOCS = [
    (1, f"{generate_text(1, 40)}\n{FOOTER}"),
    (2, f"{generate_text(2, 40)}\nseen 99 times on this site."),
    (3, f"{generate_text(1, 40)}\n{FOOTER}"),
    (4, LONG_TEXT),
    (5, LONG_TEXT.replace(" ka", "\nka")),
    (6, f"{generate_text(6, 40)} {BENCHMARK_ITEM}"),
    (0, f"{FOOTER}\nshort"),
]


def write_inputs(spark, folder, docs):
    docs_df = make_docs_df(spark, docs).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = table(
        spark, "item_id BIGINT, text STRING", [(1, BENCHMARK_ITEM), (None, None)]
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_pipeline_tokenizes_documents_that_pass_all_stages(spark, tmp_path):
    write_inputs(spark, tmp_path, DOCS)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    tokenizer = load_tokenizer()
    expected_texts = {1: DOCS[0][1], 2: generate_text(2, 40), 4: LONG_TEXT}
    expected = {
        doc_id: tokenizer.encode(text).tolist()
        for doc_id, text in expected_texts.items()
    }
    assert dict(result_df.select("doc_id", "ids").collect()) == expected


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    docs_df = write_inputs(spark, tmp_path, EDGE_CASE_DOCS + DOCS[:2])
    result_dfs = [
        stage(transform(spark, docs_df, str(tmp_path)))
        for _, transform in corpus_pipeline.STAGES
    ]
    assert [result_df.count() for result_df in result_dfs] == [10, 14, 11, 17, 17]
    for result_df in result_dfs[:-1]:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter("n_chars <> length(text) OR doc <> 'extra'").isEmpty()


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
