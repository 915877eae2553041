"""Quality rules, applied as a short-circuit cascade using only Spark SQL expressions.

A document is kept if it passes every rule, so rule order affects only the cost, not the result.
Each rule's run time and rejections are profiled on a sample, and the rule with the most additional
rejections per unit of time runs first. Only the sample's aggregates are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from snaptrail.llm.columns import doc_id, doc_text, let

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 5
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


class DocMetrics(dict):
    """A document's metrics by name. Missing metrics are computed inline where they are used."""

    def __missing__(self, name: str) -> Column:
        return METRICS[name](self)


@dataclass(frozen=True)
class QualityRule:
    """A named condition for rejecting a document. A null result counts as a pass."""

    name: str
    fails: Callable[[DocMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost per sampled document, and its rejection rate among documents that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejected: float


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def _array_size(values: Column) -> Column:
    return size(values).cast("bigint")


def _count_duplicates(values: Column) -> Column:
    return _array_size(values) - _array_size(array_distinct(values))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                [get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(starts, index - 1))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        starts = let(sort_array(indexed), find_duplicate_starts)
        return when(
            _count_duplicates(ngrams) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), ngram_at)
    return (
        when(size(words) > REPEAT_WINDOW, let(ngrams, count_repeated_words))
        .otherwise(0)
        .cast("bigint")
    )


METRICS: dict[str, Callable[[DocMetrics], Column]] = {
    "words": lambda m: regexp_extract_all(m["text"], lit(_WORD_PATTERN), 0),
    "lines": lambda m: F.filter(
        split(m["text"], "\n"), lambda line: line.rlike(_WORD_PATTERN)
    ),
    "n_words": lambda m: _array_size(m["words"]),
    "n_lines": lambda m: _array_size(m["lines"]),
    "word_chars": lambda m: length(array_join(m["words"], "")).cast("bigint"),
    "n_symbols": lambda m: _count(m["text"], _SYMBOL_PATTERN),
    "n_capitals": lambda m: _count(m["text"], r"\p{Lu}"),
    "n_non_letters": lambda m: _count(m["text"], r"[^\p{L}\p{M}\x20\x09-\x0D]"),
    "n_dup_lines": lambda m: let(m["lines"], _count_duplicates),
    "n_repeat_words": lambda m: _count_repeated_ngram_words(m["words"]),
}

BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 10),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("many_symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    QualityRule("mostly_capitals", lambda m: 5 * m["n_capitals"] > 2 * m["word_chars"]),
    QualityRule("few_letters", lambda m: 2 * m["n_non_letters"] > m["word_chars"]),
    QualityRule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 20),
    ),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return `doc_id`, the metrics named in `report`, `kept` and `rejected_by` for every row.

    Each row is evaluated independently, regardless of its id or any duplicates. Null or empty text
    has no words and is too short. `rejected_by` names the first failing rule in the cascade; for a
    text that fails several rules, it depends on the timings measured in that run.
    """
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, report, sample_rows)
    ]

    def build_result(metrics: DocMetrics) -> Column:
        metric_cols = [metrics[name].alias(name) for name in report]
        return struct(
            *metric_cols,
            _first_failed_rule(ordered_rules, metrics).alias("rejected_by"),
        )

    assessed = docs.select(doc_id(), inline(array(_with_metrics(report, build_result))))
    return assessed.select(
        "doc_id", *report, isnull("rejected_by").alias("kept"), "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` keeps, including duplicates and null ids."""
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, (), sample_rows)
    ]
    return docs.filter(
        _with_metrics(
            (), lambda metrics: _first_failed_rule(ordered_rules, metrics).isNull()
        )
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Order `rules` by rejections per unit cost, measured on about `sample_rows` documents.

    Rules often reject the same documents, so each rule's rejection rate counts only documents that
    pass the earlier rules. Metrics in `report` are computed anyway and add nothing to a rule's cost.
    """
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    rule_indices = range(len(rules))

    def profile_rules(metrics: DocMetrics) -> Column:
        # Array elements are evaluated in order, so each rule runs between two timestamps.
        nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
        outcomes = [when(rule.fails(metrics), 1).otherwise(0) for rule in rules]
        return array(
            nano_time, *(expr for outcome in outcomes for expr in (outcome, nano_time))
        )

    log = col("log")
    outcome_stats = (
        sample.select(explode(array(_with_metrics(report, profile_rules))).alias("log"))
        .groupBy(array([log[2 * i + 1] for i in rule_indices]).alias("failed"))
        .agg(
            count("*").alias("docs"),
            array([F.sum(log[2 * i + 2] - log[2 * i]) for i in rule_indices]).alias(
                "spent"
            ),
        )
        .collect()
    )
    n_sampled = max(sum(row.docs for row in outcome_stats), 1)
    costs = {
        i: max(sum(row.spent[i] for row in outcome_stats) / n_sampled, 1.0)
        for i in rule_indices
    }
    plan = []
    while costs:
        n_remaining = max(sum(row.docs for row in outcome_stats), 1)
        rejection_rates = {
            i: sum(row.docs * row.failed[i] for row in outcome_stats) / n_remaining
            for i in costs
        }
        best = max(costs, key=lambda i: (rejection_rates[i] / costs[i], -costs[i]))
        plan.append(RuleEstimate(rules[best], costs.pop(best), rejection_rates[best]))
        outcome_stats = [row for row in outcome_stats if not row.failed[best]]
    return plan


def _first_failed_rule(
    ordered_rules: Sequence[QualityRule], metrics: DocMetrics
) -> Column:
    """Return the name of the first rule that fails. Later rules are not evaluated."""
    failures = [when(rule.fails(metrics), rule.name) for rule in ordered_rules]
    return coalesce(*failures, lit(None).cast("string"))


def _with_metrics(
    report: Sequence[str], build_expr: Callable[[DocMetrics], Column]
) -> Column:
    """Apply `build_expr` to a document's metrics, computing `words` and those in `report` only once."""

    def bind(metrics: DocMetrics, names: Sequence[str]) -> Column:
        if not names:
            return build_expr(metrics)
        return let(
            metrics[names[0]],
            lambda v: bind(DocMetrics(metrics | {names[0]: v}), names[1:]),
        )

    return let(doc_text(), lambda text: bind(DocMetrics(text=text), ["words", *report]))
