"""Toxicity scores from two Kneser-Ney word bigram models, one per class.

A text's `evidence` is its per-word log-likelihood ratio: toxic minus ordinary log-likelihood. Platt
scaling, fitted on held-out labelled texts, converts that ratio into a probability.

As in any Kneser-Ney model, the mass discounted at one level forms the counts of the next: a class's
bigrams back off to its continuation counts, then to counts pooled across both classes, and finally
to a uniform distribution. Rare n-grams therefore get the same probability in both classes and do
not affect the score. The discount also grows with the n-gram's count in the other class, so that
small differences, such as a different language mix, do not outweigh the few discriminative words.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from snaptrail.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    HashIndex,
    segment_ids,
    split_batches,
)
from snaptrail.llm.columns import doc_id, doc_text
from snaptrail.llm.staging import limit_arrow_batch_size, share, stage
from snaptrail.llm.words import TokenizedTexts
from snaptrail.operators.joins import broadcast_if_small
from snaptrail.scratch import scratch_scope

SAMPLE_BYTES_PER_CLASS = 64 << 20
BIGRAM_DISCOUNT = 16.0
WORD_DISCOUNT = 2.0
# An n-gram is fully discounted and pooled unless it is this many times more frequent in one class.
SHARED_RATIO = 8.0
# Added to every text's word count, since short texts provide weak evidence.
PRIOR_WORDS = 20
_CLASSES = ("ordinary", "toxic")
# Minimum size counted per text, so that the sample's byte limit also bounds its row count.
_MIN_BYTES = 256
_SAMPLE_BUCKETS = 100
_CALIBRATION_FOLDS = 4


class _HashLookupTable:
    """Numeric values keyed by the hash in the first column. The training sample bounds its size."""

    def __init__(self, df: DataFrame, default: list[float]):
        table = df.toDF(*map(str, range(len(df.columns)))).toArrow()
        keys, *columns = (column.to_numpy() for column in table.columns)
        order = np.argsort(keys.view(np.uint64))
        self._index = HashIndex(keys.view(np.uint64)[order])
        self._values = np.vstack([np.column_stack(columns)[order], default]).astype(
            np.float32
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._index.find(keys), axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """Lookup tables of both language models, with per-class columns, and the Platt parameters."""

    bigram_counts: _HashLookupTable
    context_weights: _HashLookupTable
    word_probabilities: _HashLookupTable
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the ordinary and toxic probability of each word given its context."""
        weights = self.context_weights[contexts]
        bigram_probs = self.bigram_counts[contexts ^ words << 1] * weights[:, :2]
        return bigram_probs + self.word_probabilities[words] * weights[:, 2:]

    def log_likelihoods(self, tokens: TokenizedTexts) -> list[np.ndarray]:
        """Return the ordinary and toxic per-word log-likelihood of each text."""
        log_probs = np.log(
            self.probabilities(_previous_words(tokens), tokens.hashes), dtype=np.float64
        )
        text_ids = segment_ids(tokens.counts)
        lengths = tokens.counts + PRIOR_WORDS
        return [
            np.bincount(text_ids, column, len(lengths)) / lengths
            for column in log_probs.T
        ]


def fit(
    docs: DataFrame, labels: DataFrame, class_bytes: int = SAMPLE_BYTES_PER_CLASS
) -> ToxicityModel:
    """Train on the documents for which `labels` has a `doc_id` and a `toxic` value of 0 or 1.

    At most `class_bytes` of text are used per class, sampled uniformly by text hash. This bounds
    the size of the model, which has to be broadcast. Labels with a null id or value are ignored.
    Texts are deduplicated and treated as toxic if at least half their labels are. Unless both
    classes have examples, every text gets the same score: the smoothed fraction of toxic examples.

    For calibration, each example is weighted by the inverse of its class's sampling rate, so the
    class prior reflects the full label set rather than the sample.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        examples = stage(_sample_examples(docs, labels, class_bytes))
        is_holdout = pmod("digest", lit(_CALIBRATION_FOLDS)) == 0
        holdout = examples.filter(is_holdout).select("toxic", "weight", "text")
        scored_holdout = _compute_log_likelihoods(
            holdout, _fit_language_models(examples.filter(~is_holdout))
        )
        binned = scored_holdout.groupBy(F.round("evidence", 4), "toxic")
        calibration_rows = binned.agg(F.count("*") * F.max("weight")).collect()
        slope, intercept = _fit_platt_scaling(
            np.array(sorted(calibration_rows), float).reshape(-1, 3)
        )
        return replace(_fit_language_models(examples), slope=slope, intercept=intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, and underlying per-word log-likelihoods.

    The score depends only on the text, so null and duplicate ids have no effect. A text that is
    null or has no words has zero `evidence` and gets the calibrated score for that value.
    """
    limit_arrow_batch_size(docs.sparkSession)
    logit = model.slope * col("evidence") + model.intercept
    scored = _compute_log_likelihoods(docs.select(doc_id(), doc_text()), model)
    return scored.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), *scored.columns[1:]
    )


def _compute_log_likelihoods(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with the log-likelihoods and their difference, `evidence`."""
    broadcast_model = share(texts.sparkSession, model)
    likelihood_cols = [f"{name}_log_likelihood" for name in _CLASSES]

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            passthrough = batch.drop_columns("text")
            likelihoods = broadcast_model.value.log_likelihoods(
                TokenizedTexts(batch["text"])
            )
            yield pa.record_batch(
                [*passthrough.columns, *likelihoods],
                [*passthrough.column_names, *likelihood_cols],
            )

    ddl_fields = [
        texts.drop("text").schema.toNullable().toDDL(),
        *(f"{n} DOUBLE" for n in likelihood_cols),
    ]
    scored = texts.mapInArrow(score_batches, ", ".join(ddl_fields))
    return scored.withColumn(
        "evidence", col(likelihood_cols[1]) - col(likelihood_cols[0])
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, class_bytes: int) -> DataFrame:
    """Sample distinct labelled texts, returning `digest`, `text`, `toxic`, `size` and `weight`.

    The weight is the inverse of the sampling rate of the text's class.
    """
    texts = docs.select(doc_id(), doc_text()).withColumn("digest", xxhash64("text"))
    votes = (
        labels.groupBy("doc_id")
        .agg(avg(col("toxic").cast("int")).alias("vote"))
        .dropna()
    )
    labelled = stage(
        texts.withColumn("size", greatest(octet_length("text"), lit(_MIN_BYTES)))
        .join(votes, "doc_id")
        .filter(col("size") <= class_bytes)
        .groupBy("digest", "size")
        .agg((avg("vote") >= 0.5).alias("toxic"))
    )
    # Hash texts into small buckets, then take buckets in order while they fit the byte limit.
    ordinary_bytes, toxic_bytes = _class_sizes(labelled)
    n_buckets = (
        when(col("toxic"), toxic_bytes).otherwise(ordinary_bytes)
        / class_bytes
        * _SAMPLE_BUCKETS
    )
    bucketed = labelled.withColumn(
        "lot", floor((col("digest") / 2.0**64 + 0.5) * n_buckets)
    )
    sampled_buckets = (
        bucketed.filter(col("lot") < 2 * _SAMPLE_BUCKETS)
        .groupBy("toxic", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "size", F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
        )
        .filter(col("size") <= class_bytes)
    )
    sampled_digests = stage(
        bucketed.join(broadcast(sampled_buckets), ["toxic", "lot"], "left_semi").drop(
            "lot"
        )
    )
    sample = texts.drop("doc_id").join(broadcast_if_small(sampled_digests), "digest")
    n_total, n_sampled = (
        dict(df.groupBy("toxic").count().collect())
        for df in (labelled, sampled_digests)
    )
    weights = [
        n_total.get(label, 0) / n_sampled.get(label, 1) for label in (False, True)
    ]
    weight = when(col("toxic"), weights[1]).otherwise(weights[0])
    return sample.dropDuplicates(["digest"]).withColumn("weight", weight)


def _class_sizes(examples: DataFrame) -> tuple[int | None, int | None]:
    sum_exprs = [f"sum(size) FILTER (WHERE toxic = {label})" for label in (False, True)]
    return tuple(examples.selectExpr(*sum_exprs).first())


def _fit_language_models(examples: DataFrame) -> ToxicityModel:
    """Count and discount n-grams. Fully discounted ones are omitted from the model."""
    sizes = _class_sizes(examples)
    if not all(sizes):
        examples, sizes = examples.filter(lit(False)), (1, 1)
    scales = [size / min(sizes) for size in sizes]
    labels = range(len(_CLASSES))
    counts = col("counts")
    discounts = col("taken")
    residuals = [counts[label] - discounts[label] for label in labels]
    has_residual = residuals[0] + residuals[1] > 0

    def compute_discounts(base_discount: float) -> Column:
        rates = [counts[label] / scales[label] for label in labels]
        limits = [
            scales[label] * (base_discount + SHARED_RATIO * rates[1 - label])
            for label in labels
        ]
        return array([least(counts[label], limits[label]) for label in labels])

    def sum_per_class(name: str) -> Column:
        return array([coalesce(F.sum(col(name)[i]), lit(0.0)) for i in labels]).alias(
            name
        )

    bigrams = (
        examples.select("text", "toxic")
        .mapInArrow(_extract_bigrams, "context BIGINT, word BIGINT, toxic BOOLEAN")
        .groupBy("context", "word")
        .agg(array(count_if(~col("toxic")), count_if("toxic")).alias("counts"))
        .withColumn("taken", compute_discounts(BIGRAM_DISCOUNT))
    )
    stack_expr = "stack(3, 'bigram', context ^ shiftleft(word, 1), 'context', context, 'word', word)"
    level_counts = stage(
        bigrams.selectExpr(f"{stack_expr} AS (level, key)", "counts", "taken")
        .filter((col("level") != "bigram") | has_residual)
        .groupBy("level", "key")
        .agg(sum_per_class("counts"), sum_per_class("taken"))
        .filter((col("level") == "word") | has_residual)
    )
    words = (
        level_counts.filter("level = 'word'")
        .select("key", discounts.alias("counts"))
        .withColumn("taken", compute_discounts(WORD_DISCOUNT))
        .selectExpr("*", "greatest(taken[0] + taken[1] - 1, 0) AS shared")
    )
    totals = words.agg(
        sum_per_class("counts"), sum_per_class("taken"), F.count("*").alias("n_words")
    ).first()

    def word_probability(
        label: int, residual: Column | float, pooled_count: Column | float
    ):
        if not totals.n_words:
            return residual + 1.0
        pooled_prob = (pooled_count + totals.n_words / (totals.n_words + 1)) / sum(
            totals.taken
        )
        if not totals.counts[label]:
            return pooled_prob
        return (residual + totals.taken[label] * pooled_prob) / totals.counts[label]

    context_weights = [
        *(coalesce(try_divide(lit(1), counts[label]), lit(0.0)) for label in labels),
        *(
            coalesce(try_divide(discounts[label], counts[label]), lit(1.0))
            for label in labels
        ),
    ]
    known_words = words.filter(has_residual | (col("shared") > 0)).select(
        "key",
        *(word_probability(label, residuals[label], col("shared")) for label in labels),
    )
    return ToxicityModel(
        _HashLookupTable(
            level_counts.filter("level = 'bigram'").select("key", *residuals), [0, 0]
        ),
        _HashLookupTable(
            level_counts.filter("level = 'context'").select("key", *context_weights),
            [0, 0, 1, 1],
        ),
        _HashLookupTable(
            known_words, [word_probability(label, 0.0, 0.0) for label in labels]
        ),
    )


def _previous_words(tokens: TokenizedTexts) -> np.ndarray:
    """Return the hash of each word's predecessor, or a sentinel at the start of a text."""
    contexts = np.roll(tokens.hashes, 1)
    contexts[tokens.offsets[:-1][tokens.counts > 0]] = GOLDEN_RATIO_64
    return contexts


def _extract_bigrams(batches: Batches) -> Batches:
    """Yield each text's distinct bigrams, so repetition within a text cannot inflate counts."""
    for batch in split_batches(batches, "text"):
        tokens = TokenizedTexts(batch["text"])
        text_ids = segment_ids(tokens.counts)
        contexts = _previous_words(tokens)
        keys = (contexts ^ tokens.hashes << 1) + text_ids.view(
            np.uint64
        ) * GOLDEN_RATIO_64
        unique_idx = np.unique(keys, return_index=True)[1]
        yield pa.record_batch(
            {
                "context": contexts[unique_idx].view(np.int64),
                "word": tokens.hashes[unique_idx].view(np.int64),
                "toxic": batch["toxic"].take(text_ids[unique_idx]),
            }
        )


def _fit_platt_scaling(calibration_rows: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to rows of (evidence, label, count).

    Labels are smoothed, so the optimal slope is finite even if the classes are separable. The slope
    is never negative: evidence that is anticorrelated with the labels is ignored. The intercept is
    capped so that a text with zero evidence never scores above the base rate.
    """
    evidence, label, count = calibration_rows.T
    n_toxic = count @ label
    n_ordinary = count @ (1 - label)
    baseline = np.array([0.0, np.log((n_toxic + 1) / (n_ordinary + 2))])
    if not (n_toxic and n_ordinary):
        return 0.0, float(baseline[1])
    target = np.where(label, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack([evidence, np.ones(len(evidence))])

    def loss(params: np.ndarray) -> float:
        return count @ (
            np.logaddexp(0, features @ params) - target * (features @ params)
        )

    def fit_newton(free_mask: list[int]) -> np.ndarray:
        params = baseline
        improvement = np.inf
        free_features = features * free_mask
        while improvement > 1e-9:
            probs = 0.5 + 0.5 * np.tanh(features @ params / 2)
            hessian = free_features.T * (count * probs * (1 - probs)) @ free_features
            step = np.linalg.lstsq(
                hessian, free_features.T @ (count * (target - probs))
            )[0]
            while (improvement := loss(params) - loss(params + step)) < 0:
                step /= 2
            params = params + step
        return params

    params = fit_newton([1, 1])
    if params[1] > baseline[1]:
        params = fit_newton([1, 0])
    return tuple((params if params[0] > 0 else baseline).tolist())
