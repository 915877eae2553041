"""Tests for fuzzy line deduplication, checked against brute-force pairwise comparison."""

from random import Random
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaptrail.llm import edit_similarity, hamming, line_dedup, resemblance
from snaptrail.llm.edit_similarity import (
    edit_distance,
    cluster_similar_lines,
    is_similar,
)
from snaptrail.llm.linking import find_linked_groups
from snaptrail.llm.staging import stage
from snaptrail.llm.words import (
    TokenizedTexts,
    _normalize_separators,
    _normalize_separators_fast,
)
from snaptrail.operators import graph
from tests.llm.brute_force import label_components, levenshtein
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import to_multiset, configured


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("abé", max_size=40), min_size=4, max_size=4), st.integers(1, 64)
)
def test_edit_distance_and_similarity(parts, strip_chars):
    a = parts[0] + parts[1] * 2 + parts[2]
    b = parts[3] + parts[1] * 2
    distance = levenshtein(a, b)
    with patch("snaptrail.llm.edit_similarity._STRIP_CHARS", strip_chars):
        for limit in range(distance + 3):
            assert min(edit_distance(a, b, limit), limit + 1) == min(
                distance, limit + 1
            )
    assert is_similar(a, b, 0.8) == (5 * distance <= max(len(a), len(b)))


@pytest.mark.parametrize(
    "cell_bytes", [line_dedup.CELL_BYTES, 8_000], ids=["whole", "in cells"]
)
def test_keeps_first_line_of_each_connected_component(spark, cell_bytes):
    rng, lines = Random(1), []
    for seed, num_copies in [(1, 70), (2, 8), (3, 2), (4, 2), (5, 1)]:
        for _ in range(num_copies):
            words = generate_text(seed, 45).split()
            words[rng.randrange(45)] += rng.choice("abc")
            # Reordering the words gives a line with the same fingerprint that is not similar.
            lines.append(" ".join(words if rng.random() < 0.8 else sorted(words)))
    rng.shuffle(lines)
    labels = label_components(lines, lambda a, b: is_similar(a, b, 0.8))
    assert 5 < len(set(labels)) < len(set(lines)) / 2
    line_ids_by_doc = {
        doc_id: range(len(lines))[3 * doc_id : 3 * doc_id + 3] for doc_id in range(28)
    }
    docs = [
        (doc_id, "\n".join(lines[i] for i in line_ids))
        for doc_id, line_ids in line_ids_by_doc.items()
    ]
    result_df = line_dedup.dedup_lines(make_docs_df(spark, docs), cell_bytes=cell_bytes)
    assert dict(result_df.select("doc_id", "text").collect()) == {
        doc_id: "\n".join(lines[i] for i in line_ids if labels[i] == i)
        for doc_id, line_ids in line_ids_by_doc.items()
    }


def test_removes_similar_lines_regardless_of_length_or_fingerprint_distance(spark):
    # Synthetic lines, plus copies with up to a fifth of their words replaced or a third misspelled.
    rng, lines = Random(2), []
    for seed, num_words in enumerate([1, 2, 3, 5, 8, 12, 20, 40, 100] * 8):
        replaced = generate_text(seed, num_words).split()
        misspelled = generate_text(seed, num_words).split()
        for pos in rng.sample(range(num_words), rng.randint(1, max(num_words // 5, 1))):
            replaced[pos] = generate_text(rng.randrange(10**6), 1)
        for pos in rng.sample(range(num_words), rng.randint(1, max(num_words // 3, 1))):
            misspelled[pos] = misspelled[pos][:2] + "x" + misspelled[pos][2:]
        lines += [
            generate_text(seed, num_words),
            " ".join(replaced),
            " ".join(misspelled),
        ]
    rng.shuffle(lines)
    labels = label_components(lines, lambda a, b: is_similar(a, b, 0.8))
    assert len(set(labels)) < len(lines) / 2
    deduped_df = line_dedup.drop_repeated_lines(
        make_docs_df(spark, list(enumerate(lines)))
    )
    assert {row.doc_id for row in deduped_df.collect()} == set(labels)


def test_normalizes_case_punctuation_and_digits_and_keeps_lines_without_words(spark):
    docs = [
        (2, "POSTED on 2024/05/06!\n\n---\nnew\nnew"),
        (1, "Posted on 1999-01-02\n\n---"),
        (None, "new\nlast"),
        (3, "New.\n"),
    ]
    docs_df = make_docs_df(spark, docs)
    assert to_multiset(line_dedup.dedup_lines(docs_df)) == to_multiset(
        [
            (1, docs[1][1], 1, 0),
            (2, "\n---\nnew", 3, 2),
            (3, "", 1, 1),
            (None, "last", 2, 1),
        ]
    )
    deduped_df = line_dedup.drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in deduped_df.collect()} == {1, 2, None}


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_collapses_duplicate_rows_and_empties_later_duplicate_documents(spark, docs):
    duplicates = {(None, generate_text(906, 40)), (2**63 - 1, generate_text(909, 15))}
    expected = [(doc[0], "") if doc in duplicates else doc for doc in set(docs)]
    result_df = line_dedup.dedup_lines(make_docs_df(spark, docs))
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)


@pytest.mark.parametrize("letters", [3, 26, 5_000])
@pytest.mark.parametrize("length", [6, 70, 450])
def test_vectorized_similarity_matches_scalar_implementation(
    monkeypatch, letters, length
):
    # Synthetic lines, each with a copy edited to roughly the similarity threshold.
    rng, lines = Random(length), []
    alphabet = [chr(0x4E00 + i) for i in range(letters)]
    for _ in range(70):
        line = rng.choices(alphabet, k=rng.randint(length, 2 * length))
        lines.append("".join(line))
        for _ in range(int(len(line) * rng.uniform(0.15, 0.5))):
            pos = rng.randrange(len(line))
            line[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
    rng.shuffle(lines)
    expected = label_components(lines, lambda a, b: is_similar(a, b, 0.8))
    assert 20 < len(set(expected)) < 135

    monkeypatch.setattr(edit_similarity, "_FEW_PAIRS", 0)
    monkeypatch.delattr(edit_similarity, "is_similar")
    indices = np.arange(len(lines))
    assert cluster_similar_lines(
        lines, 0 * indices, indices, indices, 0.8
    ).tolist() == list(expected)


def test_large_cluster_needs_few_comparisons_and_small_clusters_are_still_found():
    labels, batch_sizes = np.zeros(20_000, int), []
    labels[[5, 19_000]], labels[9_000:9_010], labels[-1] = 5, 9_000, 9_000

    def has_same_label(a, b):
        batch_sizes.append(np.broadcast(a, b).size)
        return labels[a] == labels[b]

    lengths = np.full(len(labels), 50)
    assert (
        find_linked_groups(0 * labels, lengths, lengths, has_same_label, has_same_label)
        == labels
    ).all()
    assert len(batch_sizes) < 2_000 and sum(batch_sizes) < 100 * len(labels)


def test_normalizes_a_batch_of_lines():
    texts = pa.array(["", "One,  two!", "--", "É 42", "a\nb", "漢字", " "])
    assert TokenizedTexts(texts, fold_digits=True).joined() == [
        "",
        "one two",
        "",
        "é 00",
        "a b",
        "漢 字",
        "",
    ]


def test_each_pair_with_an_outside_member_is_compared_in_exactly_one_cell(spark):
    members_df = spark.range(40).selectExpr(
        "1L AS hood",
        "id AS place",
        "id < 25 AS outside",
        "4L AS parties",
        "2L AS homes",
    )
    assignments = line_dedup._assign_comparison_cells(members_df).collect()
    compared_pairs = [
        (a.place, b.place)
        for a in assignments
        for b in assignments
        if a.cell == b.cell and a.side != b.side and a.place < b.place
    ]
    assert sorted(compared_pairs) == [
        (a, b) for a in range(25) for b in range(a + 1, 40)
    ]


def test_large_bucket_is_searched_in_tiles_and_pruned_by_length():
    rng, size = np.random.default_rng(1), 5_000
    entries = np.zeros(size, resemblance._ENTRY_DTYPE)
    entries["wording"], entries["length"] = np.arange(size), rng.integers(
        100, 2_000, size
    )
    entries["marks"] = rng.integers(0, 2**64, (size, 4), np.uint64)
    entries["marks"][-1], entries["length"][[0, -1]] = entries["marks"][0], (800, 1_000)
    bucket = pa.record_batch({"part": [0], "entries": [entries.tobytes()]})
    with patch("numpy.bitwise_count", wraps=np.bitwise_count) as popcount_spy:
        [result] = resemblance._hoods([bucket], 0.8)
    cluster_ids = dict(zip(result["wording"].to_pylist(), result["hood"].to_pylist()))
    assert cluster_ids[0] == cluster_ids[size - 1] and len(cluster_ids) < 10
    assert popcount_spy.call_count < size / 10
    assert sum(call.args[0].size for call in popcount_spy.call_args_list) < size**2 / 5


@pytest.mark.parametrize(
    "few_pairs", [0, 12, 1_000], ids=["side by side", "both", "end to end"]
)
@pytest.mark.parametrize("letters", [2, 26, 5_000])
def test_batched_similarity_handles_mixed_line_lengths(monkeypatch, letters, few_pairs):
    # Synthetic lines, each with a copy edited to roughly the similarity threshold.
    rng, lines = Random(letters), []
    alphabet = [chr(0x4E00 + i) for i in range(letters)]
    for _ in range(90):
        line = rng.choices(alphabet, k=rng.randint(1, 1_800))
        lines.append("".join(line))
        for _ in range(int(len(line) * rng.uniform(0.2, 0.6))):
            pos = rng.randrange(len(line))
            line[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        lines.append("".join(line))
    expected = [is_similar(a, b, 0.8) for a, b in zip(lines[::2], lines[1::2])]
    assert 10 < sum(expected) < 80

    monkeypatch.setattr(edit_similarity, "_FEW_PAIRS", few_pairs)
    monkeypatch.delattr(edit_similarity, "is_similar")
    indices = np.arange(len(lines))
    labels = cluster_similar_lines(lines, indices // 2, indices, indices, 0.8)
    assert (labels[1::2] == indices[::2]).tolist() == expected


def test_scans_input_once_for_sketches_and_once_for_candidates(spark):
    line = generate_text(1, 40)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        (3, f"{line} again\n{line}\nlast"),
        (1, f"--\n{line}\n{line}"),
        (2, "--"),
        (4, None),
    ]
    docs_df = make_docs_df(spark, 2 * rows).repartition(3)
    result = line_dedup.repeated_lines(
        docs_df.mapInArrow(count_rows, docs_df.schema)
    ).collect()
    assert sorted(
        (row.doc.doc_id, row.n_lines, sorted(row.removed)) for row in result
    ) == [
        (1, 2, [2]),
        (2, 0, []),
        (3, 3, [0, 1]),
        (4, 0, []),
    ]
    assert rows_read.value == 2 * docs_df.count()


@pytest.mark.parametrize("letters", [2, 26, 5_000])
def test_similarity_of_pairs_with_common_prefix_and_suffix(letters):
    # Synthetic lines, each with a copy whose middle is replaced, near the similarity threshold.
    rng, lines = Random(letters), []
    alphabet = [chr(0x4E00 + i) for i in range(letters)]
    for _ in range(300):
        sizes = [rng.randint(0, max_size) for max_size in (90, 50, 50, 90)]
        prefix, middle_a, middle_b, suffix = (
            "".join(rng.choices(alphabet, k=size)) for size in sizes
        )
        lines += [prefix + middle_a + suffix, prefix + middle_b + suffix]
    pairs = zip(lines[::2], lines[1::2])
    expected = [5 * levenshtein(a, b) <= max(len(a), len(b)) for a, b in pairs]
    assert 30 < sum(expected) < 270

    indices = np.arange(len(lines))
    labels = cluster_similar_lines(lines, indices // 2, indices, indices, 0.8)
    assert (labels[1::2] == indices[::2]).tolist() == expected


def test_single_short_edit_skips_edit_distance_matrix(monkeypatch):
    monkeypatch.delattr(edit_similarity._PackedLines, "_advance")
    line = generate_text(1, 100)
    indices = np.arange(2)
    lines = [line, f"{line[:200]} inserted {line[205:]}"]
    assert cluster_similar_lines(
        lines, 0 * indices, indices, indices, 0.8
    ).tolist() == [0, 0]


def test_small_input_uses_few_shuffle_partitions_and_restores_config(
    spark, monkeypatch
):
    key = "spark.sql.shuffle.partitions"
    partition_counts = []
    original_merge = line_dedup._merged
    monkeypatch.setattr(
        line_dedup,
        "_merged",
        lambda clusters: partition_counts.append(spark.conf.get(key))
        or original_merge(clusters),
    )
    with configured(spark, {key: 500}):
        result_df = line_dedup.repeated_lines(
            make_docs_df(spark, [(1, "one line\nOne line!")])
        )
        assert spark.conf.get(key) == "500"
    assert spark.conf.get("parquet.enable.dictionary", None) is None
    assert partition_counts == [str(spark.sparkContext.defaultParallelism)]
    assert result_df.first().removed == [1]


def test_lines_without_candidates_are_pruned_before_bucket_shuffle(spark, monkeypatch):
    # Synthetic lines of random letters. Only the first has a near-duplicate.
    rng = Random(1)
    shuffled_bytes = spark.sparkContext.accumulator(0)
    original_search = resemblance._hoods
    lines = ["".join(rng.choices(ascii_lowercase, k=150)) for _ in range(500)]
    lines.append(f"{lines[0]} again")

    def count_bytes(batch):
        shuffled_bytes.add(sum(map(len, batch["entries"].to_pylist())))
        return batch

    monkeypatch.setattr(
        resemblance,
        "_hoods",
        lambda batches, min_ratio: original_search(
            map(count_bytes, batches), min_ratio
        ),
    )
    signatures = pa.table(
        {"wording": 999 * np.arange(501), **resemblance.compute_signatures(lines, 0.8)}
    )
    result = resemblance.find_minhash_clusters(
        stage(spark.createDataFrame(signatures)), 0.8
    ).collect()
    assert sorted(row.wording for row in result) == [0, 999 * 500]
    assert 0 < shuffled_bytes.value / resemblance._ENTRY_DTYPE.itemsize < 100


@pytest.mark.parametrize("ratio", [0, 0.5, 0.8, 0.95, 1])
def test_probes_match_at_maximum_length_difference(ratio):
    longer_lengths = np.arange(1, 20_000)
    lengths = np.column_stack(
        [np.ceil(longer_lengths * ratio - 1e-6).clip(1), longer_lengths]
    ).astype(np.int32)
    probes = np.zeros(lengths.shape, resemblance._PROBE_DTYPE)
    probes["spot"] = 10_000 * longer_lengths[:, None] + resemblance._length_bins(
        lengths
    )
    isolated_probe = np.zeros(1, resemblance._PROBE_DTYPE)
    batch = pa.record_batch(
        {"part": [0, 0], "probes": [probes.tobytes(), isolated_probe.tobytes()]}
    )
    [filtered] = resemblance._drop_isolated_probes([batch], ratio)
    assert filtered["probes"].to_pylist() == [probes.tobytes(), b""]


def test_bucketing_entries_in_chunks_gives_same_clusters(spark, monkeypatch):
    lines = [
        generate_text(seed, 30) + suffix
        for seed in range(20)
        for suffix in ("", " again")
    ]
    signatures = pa.table(
        {"wording": np.arange(40), **resemblance.compute_signatures(lines, 0.8)}
    )
    signatures = stage(spark.createDataFrame(signatures))
    unchunked_df = resemblance.find_minhash_clusters(signatures, 0.8)
    assert unchunked_df.select("wording").distinct().count() == 40
    monkeypatch.setattr(resemblance, "_TASK_ENTRIES", 500)
    assert to_multiset(
        resemblance.find_minhash_clusters(signatures, 0.8)
    ) == to_multiset(unchunked_df)


def test_trigram_filter_only_matches_nearby_positions():
    # Synthetic passages of random letters.
    first, second = (
        "".join(Random(seed).choices(ascii_lowercase, k=150)) for seed in (1, 2)
    )
    packed = edit_similarity._PackedLines(
        [f"{first} {second}", f"{second} {first}", f"so {first} {second}"], 0.8
    )
    assert packed.may_be_similar(np.array([[0]]), np.array([1, 2])).tolist() == [
        [False, True]
    ]


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.95, 1])
def test_trigram_filter_has_no_false_negatives_at_similarity_threshold(similarity):
    # Synthetic lines, each with a worst-case copy: its edits break as many trigrams as possible
    # and shift the rest as far as possible.
    rng, lines = Random(3), []
    alphabet = [chr(0x4E00 + i) for i in range(5_000)]
    for length in range(1, 600):
        line = rng.choices(alphabet, k=length)
        edited = line.copy()
        max_edits = int((1 - similarity) * length + 1e-9)
        num_insertions = rng.choice([0, max_edits // 4, max_edits // 2])
        for i in range(max_edits - num_insertions):
            edited[3 * i] = ""
        for i in range(num_insertions):
            edited[-1 - 2 * i] += "x"
        direction = rng.choice([1, -1])
        lines += ["".join(edited)[::direction], "".join(line)[::direction]]
    packed = edit_similarity._PackedLines(lines, similarity)
    indices = np.arange(len(lines))
    assert packed.may_be_similar(indices[::2, None], indices[1::2]).diagonal().all()


def test_pair_shared_by_multiple_cells_is_compared_once():
    line = generate_text(1, 30)
    indices = np.arange(20)
    packed_cls = edit_similarity._PackedLines
    with patch.object(
        packed_cls, "are_similar", autospec=True, side_effect=packed_cls.are_similar
    ) as similarity_spy:
        labels = cluster_similar_lines(
            [line, f"{line} again"] * 10, indices // 2, indices, indices, 0.8
        )
    assert (labels == indices // 2 * 2).all()
    assert sum(len(call.args[1]) for call in similarity_spy.call_args_list) == 1


def test_extracts_candidate_lines_after_multibyte_characters_and_invalid_utf8(spark):
    # Synthetic texts, deliberately corrupted with invalid UTF-8 bytes.
    line = generate_text(1, 3).encode()
    texts = [
        "漢é😀".encode() * 9 + b"\n\n" + line,
        b"x\xff\xe6\xbc\n" + line + b"s\xc3\nlast",
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id BIGINT, text BINARY"
    )
    result_df = line_dedup.repeated_lines(
        docs_df.selectExpr("doc_id", "string(text) AS text")
    )
    assert sorted(result_df.select("doc.doc_id", "n_lines", "removed").collect()) == [
        (0, 2, []),
        (1, 3, [1]),
    ]


def test_fast_separator_normalization_matches_regex_implementation():
    code_points = [*range(0xD800), *range(0xE000, 0x21000)]
    texts = pa.array(
        ["", *(f"some {chr(code_point)}" for code_point in code_points), ""]
    )[1:]
    assert _normalize_separators_fast(texts).equals(_normalize_separators(texts))


def test_connected_components_converges_in_few_iterations_on_long_chain(spark):
    edges_df = stage(
        spark.range(5_000).filter("id <> 99").selectExpr("id AS a", "id + 1 AS b")
    )
    with (
        configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        patch.object(graph, "_contract", wraps=graph._contract) as contract_spy,
    ):
        component_sizes = (
            hamming.connected_components_bigint(edges_df)
            .groupBy("label")
            .count()
            .collect()
        )
    assert sorted(row["count"] for row in component_sizes) == [100, 4_901]
    assert contract_spy.call_count == 2
