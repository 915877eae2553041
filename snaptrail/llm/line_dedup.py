"""Corpus-wide exact and near-duplicate line removal.

Lines are compared by their normalised words, with all digits treated as equal. Two lines share an
edge if their edit similarity is high. Only the first occurrence in each connected component is kept.

Exact duplicates are collapsed before any comparison, so common lines do not create hot keys. Two
searches then generate candidate clusters (the `hood` column): SimHash finds lines with similar word
sets, and MinHash finds lines that share many shingles. Text is fetched only for these candidates,
and within a cluster, edit similarity alone determines which lines are duplicates.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from snaptrail.llm.batches import (
    Batches,
    coalesce_batches,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    split_batches,
    rebatch_by_key,
)
from snaptrail.llm.columns import (
    DOC_KEY_TYPE,
    doc_key,
    pack_with_doc_key,
    let,
    dedup_by_doc_key,
)
from snaptrail.llm.edit_similarity import cluster_similar_lines
from snaptrail.llm.hamming import (
    connected_components_bigint,
    cluster_by_hamming_distance,
    majority_bits,
)
from snaptrail.llm.resemblance import find_minhash_clusters, compute_signatures
from snaptrail.llm.staging import limit_arrow_batch_size, stage, stage_result
from snaptrail.llm.words import TokenizedTexts
from snaptrail.operators import joins
from snaptrail.operators.joins import broadcast_if_small, join_skewed_lookup
from snaptrail.session import overriding

MAX_DISTANCE = 5
MIN_SIMILARITY = 0.8
CELL_BYTES = 4 << 20
# Added to each line's size, so that a cell's byte limit also bounds its line count.
_LINE_OVERHEAD = 512
_TASK_LINES = 45_000
# Each task verifies cells in batches of about this many bytes.
_VERIFY_BYTES = 12 << 20
# Maximum lines and characters per shuffle partition, provided the session has enough partitions.
_PARTITION_LINES = 200_000
_PARTITION_CHARS = 64 << 20
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Staged columns are mostly hashes, which gain nothing from dictionary encoding or min/max pruning.
_DISABLED_PARQUET_OPTIONS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
    "parquet.size.statistics.enabled",
)
_FEATURE_BITS = 34
# Merge overlapping clusters if that grows their number of line pairs by at most this factor.
_MERGE_FACTOR = 4
_SKETCH_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, line_no INT, start INT, size INT, n_lines BIGINT,"
    " wording BIGINT, fingerprint BIGINT, length INT, signature BINARY"
)

Verifier = Callable[[DataFrame, int], DataFrame]


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate lines and return each document's `doc_id`, `text`, `n_lines` and `n_removed`.

    Text is split on line feeds. Lines without words are always kept and do not count towards
    `n_lines`. Null text stays null. Rows with the same id and text are treated as one document and
    produce one row. See `repeated_lines` for options.
    """
    return _remove_duplicate_lines(docs, options).select(
        "doc.doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Return `docs` with the text from `dedup_lines`, dropping documents that lost all their words."""
    deduped = _remove_duplicate_lines(docs, options).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return deduped.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def repeated_lines(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Find the duplicate lines for each `doc` key.

    `n_lines` counts the lines with words, and `removed` holds the zero-based duplicate line numbers.
    Candidate clusters are compared in cells of about `cell_bytes`, which does not affect the result.
    """
    spark = docs.sparkSession
    conf_overrides = ExitStack()

    def find_duplicates() -> DataFrame:
        sketch = partial(_sketch_lines, min_similarity=min_similarity)
        texts = docs.select(
            doc_key(), coalesce("text", lit("")).cast("binary").alias("text")
        )
        lines = stage(
            _mark_exact_duplicates(texts.mapInArrow(sketch, _SKETCH_SCHEMA)), "snappy"
        )
        conf_overrides.enter_context(
            overriding(
                spark, _SHUFFLE_PARTITIONS_CONF, str(_estimate_partitions(lines))
            )
        )
        distinct_lines = lines.filter("is_first")
        minhash_clusters = find_minhash_clusters(distinct_lines, min_similarity)
        simhash_clusters = _find_simhash_clusters(
            distinct_lines.select("fingerprint", "wording"), max_distance
        )
        members = stage(_merged(stage(simhash_clusters.unionByName(minhash_clusters))))
        locations = stage(_locate_first_occurrences(members, distinct_lines))
        verify = partial(_verify_candidates, min_similarity=min_similarity)
        edges = _find_similarity_edges(
            _build_candidates(texts, locations, members), verify, cell_bytes
        )
        return _aggregate_by_doc(
            lines.filter("is_repeat OR n_lines IS NOT NULL")
            .selectExpr("doc", "if(is_repeat, line_no, NULL) AS line_no", "n_lines")
            .unionByName(
                _select_later_duplicates(edges, locations), allowMissingColumns=True
            ),
            F.max("n_lines").alias("n_lines"),
            collect_set("line_no").alias("removed"),
        )

    limit_arrow_batch_size(spark)
    with conf_overrides:
        for conf_key in _DISABLED_PARQUET_OPTIONS:
            conf_overrides.enter_context(overriding(spark, conf_key, "false"))
        return stage_result(spark, find_duplicates)


def _estimate_partitions(lines: DataFrame) -> int:
    """Estimate the shuffle partitions needed for the staged `lines`, capped at the session setting.

    The search runs dozens of shuffles of narrow rows, and each task opens one file per partition.
    """
    spark = lines.sparkSession
    num_lines, num_chars = lines.selectExpr(
        "count(*)", "ifnull(sum(length), 0)"
    ).first()
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        num_lines // _PARTITION_LINES + 1, num_chars // _PARTITION_CHARS + 1, cores
    )
    return min(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)))


def _remove_duplicate_lines(docs: DataFrame, options: dict) -> DataFrame:
    def join_kept_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )

    text = when(size("removed") > 0, let(split("row.text", "\n"), join_kept_lines))
    joined = dedup_by_doc_key(pack_with_doc_key(docs)).join(
        repeated_lines(docs, **options), "doc"
    )
    return joined.withColumns(
        {
            "text": text.otherwise(col("row.text")),
            "n_removed": size("removed").cast("bigint"),
        }
    )


def _sketch_lines(batches: Batches, min_similarity: float) -> Batches:
    """Emit a row per line with words, or one row with null `line_no` for a document with no words.

    Only a document's first row has `n_lines` set. A line that duplicates an earlier one in the same
    batch is resolved here and gets a null `wording`. `start` and `size` are measured in bytes of
    the binary `text`.
    """
    for batch in map(_dedup_and_sort_docs, split_batches(batches, "text")):
        lines = pc.split_pattern(batch["text"], "\n")
        lines_per_doc = lines.value_lengths().to_numpy()
        doc_indices = segment_ids(lines_per_doc)
        line_numbers = concat_ranges(0, lines_per_doc).astype(np.int32)
        sizes = pc.binary_length(lines.flatten()).to_numpy()
        words = _tokenize_lines(lines.flatten())
        starts = lengths_to_offsets(sizes + 1)[:-1]
        starts = starts - starts[lengths_to_offsets(lines_per_doc)[doc_indices]]
        has_words = words.counts > 0
        line_hashes = words.sequence_hashes().view(np.int64)
        n_lines = np.bincount(doc_indices[has_words], minlength=len(batch))[doc_indices]
        rows = np.flatnonzero(has_words | (line_numbers == 0) & (n_lines == 0))
        is_new = np.zeros(len(doc_indices), bool)
        is_new[
            np.flatnonzero(has_words)[
                np.unique(line_hashes[has_words], return_index=True)[1]
            ]
        ] = True
        texts = words.joined()
        signature_inputs = [
            texts[row] if new else "" for row, new in zip(rows.tolist(), is_new[rows])
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices[rows]),
                "line_no": pa.array(line_numbers[rows], mask=~has_words[rows]),
                "start": starts[rows].astype(np.int32),
                "size": sizes[rows].astype(np.int32),
                "n_lines": pa.array(
                    n_lines[rows], mask=np.diff(doc_indices[rows], prepend=-1) == 0
                ),
                "wording": pa.array(line_hashes[rows], mask=~is_new[rows]),
                "fingerprint": _compute_fingerprints(words)[rows],
                **compute_signatures(signature_inputs, min_similarity),
            }
        )


def _tokenize_lines(lines: pa.Array) -> TokenizedTexts:
    """Tokenize binary `lines` into words. Invalid UTF-8 bytes act as word separators."""
    try:
        texts = lines.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([line.decode(errors="replace") for line in lines.to_pylist()])
    return TokenizedTexts(texts, fold_digits=True)


def _dedup_and_sort_docs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per `doc` key, sorted by key."""
    fields = [
        field.cast(pa.int64()).fill_null(0).to_numpy()
        for field in batch["doc"].flatten()
    ]
    return batch.take(np.unique(np.column_stack(fields), axis=0, return_index=True)[1])


def _compute_fingerprints(words: TokenizedTexts) -> np.ndarray:
    # Count each word once per line, or all long lines in a language would get similar fingerprints.
    features = segment_ids(words.counts).view(np.uint64) << _FEATURE_BITS
    features = np.sort(features | words.hashes >> (64 - _FEATURE_BITS))
    features = features[run_starts(features)]
    counts = np.bincount(
        (features >> _FEATURE_BITS).view(np.int64), minlength=len(words.counts)
    )
    return majority_bits(mix64(features << (64 - _FEATURE_BITS)), counts)


def _mark_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Flag one row per distinct line as `is_first`, and one per later occurrence as `is_repeat`.

    `wording` is replaced with a unique row id. The result must be staged to keep these ids stable.
    """
    key = coalesce("wording", xxhash64("doc", "line_no"))
    window = Window.partitionBy("key", "fingerprint").orderBy("place")
    return (
        sketches.withColumns({"key": key, "place": struct("doc", "line_no")})
        .drop("doc", "line_no")
        .withColumn("before", lag("place").over(window))
        .selectExpr(
            "*",
            "place.*",
            "wording IS NOT NULL AND before IS NULL AS is_first",
            "if(wording IS NULL, place.line_no IS NOT NULL, before <> place) IS TRUE AS is_repeat",
        )
        .drop("key", "place", "before")
        .withColumn("wording", monotonically_increasing_id())
    )


def _aggregate_by_doc(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by `doc`, shuffling first as the rows are too scattered for map-side aggregation."""
    # Collect aggregates sort the rows, which is much faster on a numeric key than on a struct.
    keys = "digest", "doc_id", "unnumbered"
    flattened = df.select("doc.*", *df.drop("doc").columns).repartition(*keys)
    doc = struct(*df.schema["doc"].dataType.names).cast(DOC_KEY_TYPE).alias("doc")
    return flattened.groupBy(*keys).agg(*aggregates).select(doc, "*").drop(*keys)


def _find_simhash_clusters(distinct_lines: DataFrame, radius: int) -> DataFrame:
    """Return `hood` and `wording` for lines whose fingerprint is within `radius` of another line's."""
    fingerprints = stage(distinct_lines.groupBy("fingerprint").count())
    collisions = fingerprints.filter("count > 1").select("fingerprint")
    clusters = cluster_by_hamming_distance(fingerprints, radius).join(
        collisions, "fingerprint", "full"
    )
    clusters = stage(
        clusters.selectExpr("fingerprint", "coalesce(label, fingerprint) AS hood")
    )
    return join_skewed_lookup(
        distinct_lines, clusters, "fingerprint", clusters.count()
    ).drop("fingerprint")


def _merged(hoods: DataFrame) -> DataFrame:
    """Return the `hoods` of each `wording`, given staged cluster memberships.

    Heavily overlapping clusters are merged so that their lines are compared only once.
    """
    sizes = stage(
        hoods.groupBy("hood").agg(F.min("wording").alias("a"), count("*").alias("n"))
    )
    star_edges = join_skewed_lookup(hoods, sizes.drop("n"), "hood", sizes.count())
    edges = stage(
        star_edges.selectExpr("a", "wording AS b").filter("a <> b").distinct()
    )
    labels = stage(connected_components_bigint(edges).toDF("wording", "label"))
    pair_counts = sizes.groupBy(col("a").alias("wording")).agg(
        F.sum(F.pow("n", 2)).alias("pairs")
    )
    is_costly = F.pow(count("*"), 2) > _MERGE_FACTOR * F.sum("pairs")
    components = (
        labels.join(pair_counts, "wording", "left")
        .groupBy("label")
        .agg(is_costly.alias("apart"))
    )
    costly_components = stage(components.filter("apart"))
    labels = join_skewed_lookup(
        labels, costly_components, "label", costly_components.count(), "left"
    )
    merged = labels.filter("apart IS NULL").selectExpr(
        "wording", "array(xxhash64(label)) AS hoods"
    )
    unmerged_ids = broadcast_if_small(labels.filter("apart").select("wording"))
    unmerged = (
        hoods.join(unmerged_ids, "wording").groupBy("wording").agg(collect_list("hood"))
    )
    return merged.union(unmerged)


def _locate_first_occurrences(
    members: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return the location of the first occurrence of each `wording` in the staged `members`."""
    locations = distinct_lines.select("wording", "doc", "line_no", "start", "size")
    return locations.join(
        broadcast_if_small(members.select("wording")), "wording", "left_semi"
    )


def _build_candidates(
    texts: DataFrame, locations: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per candidate `line` and `hood`, with the line id as `place`."""
    lines = stage(
        _fetch_line_texts(locations, texts).join(members, "wording"), "snappy"
    )
    return lines.selectExpr("wording AS place", "line", "explode(hoods) AS hood")


def _fetch_line_texts(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `line` for each staged `wording`, extracted in the partition holding its document."""
    requests = _aggregate_by_doc(
        locations, collect_list(struct("wording", "start", "size")).alias("asked")
    )
    if locations.count() <= joins.BROADCAST_ROWS:
        requests = broadcast(requests)

    def extract_lines(text: Column) -> Column:
        return transform(
            "asked",
            lambda span: struct(span.wording, text.substr(span.start + 1, span.size)),
        )

    lines = texts.join(requests, "doc").select(inline(let(col("text"), extract_lines)))
    return lines.toDF("wording", "line").dropDuplicates(["wording"])


def _find_similarity_edges(
    candidates: DataFrame, verify: Verifier, cell_bytes: int
) -> DataFrame:
    """Return edges between line ids, `a` and `b`, that connect all similar lines in each cluster.

    A cluster too large for one cell is hash-partitioned into cells twice, independently. This
    connects almost all of a large set of near duplicates at linear cost. Only lines still outside
    the cluster's largest component are then compared with all others, in blocks, with each pair of
    blocks compared once.
    """

    def count_cells(condition: Column) -> Column:
        sizes = when(condition, octet_length("line") + _LINE_OVERHEAD)
        return ceil(F.sum(sizes) / cell_bytes)

    cell_counts = candidates.groupBy("hood").agg(count_cells(lit(True)).alias("cells"))
    oversized = stage(cell_counts.filter("cells > 1"))
    n_oversized = oversized.count()
    with_cell_counts = join_skewed_lookup(
        candidates, oversized, "hood", n_oversized, "left"
    ).fillna({"cells": 1})
    cell_expr = "if(cells = 1, hood, xxhash64(hood, deal, pmod(xxhash64(deal, place), cells))) AS cell"
    assigned = with_cell_counts.selectExpr(
        "*", "explode(sequence(1, least(cells, 2))) AS deal"
    )
    assigned = assigned.selectExpr(
        "*", "place AS group", "xxhash64(place) AS side", cell_expr
    )
    edges = verify(assigned, candidates.count() // _TASK_LINES)
    if not n_oversized:
        return edges

    components = connected_components_bigint(edges).toDF("place", "label")
    members = with_cell_counts.filter("cells > 1").join(components, "place", "left")
    members = stage(
        members.withColumn("group", coalesce("label", "place")).drop("label")
    )
    sizes = members.groupBy("hood", "group").count()
    largest = sizes.groupBy("hood").agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    members = join_skewed_lookup(members, stage(largest), "hood", n_oversized)
    is_outside = expr("group <> largest")
    block_counts = count_cells(is_outside).alias("parties"), count_cells(
        ~is_outside
    ).alias("homes")
    blocks = stage(members.groupBy("hood").agg(*block_counts).filter("parties > 0"))
    if n_block_pairs := blocks.selectExpr(
        "sum(parties * (parties + 1 + 2 * homes) DIV 2)"
    ).first()[0]:
        reassigned = _assign_comparison_cells(
            join_skewed_lookup(
                members.withColumn("outside", is_outside), blocks, "hood", n_oversized
            )
        )
        edges = edges.unionByName(verify(reassigned, n_block_pairs // 2))
    return edges


def _assign_comparison_cells(members: DataFrame) -> DataFrame:
    """Assign a `cell` to each pair of blocks that includes at least one `outside` block.

    `parties` and `homes` are the numbers of blocks outside and inside the largest component.
    """
    block_expr = "if(outside, pmod(xxhash64(place), parties), parties + pmod(xxhash64(place), homes))"
    other_block_expr = "explode(sequence(0, if(outside, parties + homes, parties) - 1))"
    return members.selectExpr(
        "*", f"{block_expr} AS block", f"{other_block_expr} AS other"
    ).selectExpr(
        "*",
        "if(block = other, xxhash64(place), block) AS side",
        "xxhash64(hood, least(block, other), greatest(block, other)) AS cell",
    )


def _select_later_duplicates(edges: DataFrame, locations: DataFrame) -> DataFrame:
    """Return `doc` and `line_no` for each line in `locations` that is connected to an earlier one."""
    labels = connected_components_bigint(edges).toDF("wording", "label")
    labelled = stage(labels.join(locations.drop("start", "size"), "wording"))
    first_line_id = F.min(struct("doc", "line_no", "wording"))["wording"].alias(
        "wording"
    )
    earliest = labelled.groupBy("label").agg(first_line_id)
    return labelled.join(earliest, "wording", "left_anti").select("doc", "line_no")


def _verify_candidates(
    dealt: DataFrame, tasks: int, min_similarity: float
) -> DataFrame:
    """Return an edge from each line id `b` to the smallest id `a` connected to it within its `cell`.

    Pairs in the same `group` are already connected, and pairs on the same `side` are compared in
    another cell, so both are skipped. `tasks` is explicit because input size underestimates this
    work. Cells with the same upper 32 bits are co-located, so shared pairs are verified only once.
    """

    def find_edges(batches: Batches) -> Batches:
        cell_batches = rebatch_by_key(split_batches(batches, "line"), "cell")
        for batch in coalesce_batches(cell_batches, _VERIFY_BYTES):
            encoded = batch["line"].dictionary_encode()
            distinct_lines = _tokenize_lines(encoded.dictionary).joined()
            lines = [
                distinct_lines[index] for index in encoded.indices.to_numpy().tolist()
            ]
            keys = (batch[name].to_numpy() for name in ("cell", "group", "side"))
            roots = cluster_similar_lines(lines, *keys, min_similarity)
            duplicates = np.flatnonzero(roots != np.arange(len(batch)))
            line_ids = batch["place"]
            yield pa.record_batch(
                {"a": line_ids.take(roots[duplicates]), "b": line_ids.take(duplicates)}
            )

    tasks = max(tasks, dealt.sparkSession.sparkContext.defaultParallelism)
    return stage(
        dealt.select("cell", "place", xxhash64("group").alias("group"), "side", "line")
        .repartition(tasks, shiftright("cell", 32))
        .sortWithinPartitions("cell", "place")
        .mapInArrow(find_edges, "a BIGINT, b BIGINT")
        .filter("a <> b")
    )
