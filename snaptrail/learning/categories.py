"""Subject category prediction for datasets without a publisher-assigned category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    log1p,
    size,
    transform,
    xxhash64,
)

from snaptrail.functions.json_values import get_json_string, parse_json_objects
from snaptrail.functions.text import distinct_words
from snaptrail.operators.joins import BROADCAST_ROWS, join_skewed_lookup
from snaptrail.operators.picking import get_latest_rows, select_columns_through
from snaptrail.scratch import stash

# Hold out 25% of the labelled datasets for testing. Hashing the ID makes the split deterministic.
_SPLIT_EXPR = """CASE WHEN category IS NULL THEN 'unlabelled'
                 WHEN sha2(id, 256) < '4' THEN 'test'
                 ELSE 'train' END"""


def suggest_categories(history_df: DataFrame) -> DataFrame:
    """Predict each dataset's category from its title and description.

    Returns each `id` with its `split`, original `category` and `suggested` category.

    Uses complement naive Bayes, which handles class imbalance well (Rennie et al., 2003). The model
    is trained on the `train` split only and stored as a table of co-occurring (word, category)
    pairs. Each word counts once per dataset, so repetition in a long description cannot outweigh
    the title. Datasets with only out-of-vocabulary words fall back to the most common category.
    """
    latest_df = get_latest_rows(select_columns_through(history_df, "classification"))
    words = distinct_words(concat_ws(" ", "name", "description"))
    datasets_df = stash(
        parse_json_objects(latest_df, subject="classification")
        .withColumn("category", get_json_string(col("subject"), "$.category"))
        .select(
            "id", expr(_SPLIT_EXPR).alias("split"), "category", words.alias("words")
        )
        # Use a placeholder token so that having no words is also a feature.
        .withColumn("words", expr("if(size(words) = 0, array(''), words)"))
        .withColumn("words", transform("words", lambda word: xxhash64(word)))
    )
    train_df = datasets_df.filter("split = 'train'").withColumn(
        "label", xxhash64("category")
    )
    categories_df = stash(
        train_df.groupBy("label", col("category").alias("suggested")).agg(
            count("*").alias("datasets"), F.sum(size("words")).alias("words")
        )
    )
    num_categories, majority_category = categories_df.selectExpr(
        "count(*)", "min_by(suggested, (-datasets, suggested))"
    ).first()

    predictions_df = _predict_labels(
        datasets_df, _weights(train_df, categories_df, num_categories)
    )
    suggestions_df = join_skewed_lookup(
        predictions_df,
        categories_df.select("label", "suggested"),
        "label",
        num_categories,
    )
    return datasets_df.join(suggestions_df, "id", "left").select(
        "id",
        "split",
        "category",
        coalesce("suggested", lit(majority_category)).alias("suggested"),
    )


def _weights(
    train_df: DataFrame, categories_df: DataFrame, num_categories: int
) -> DataFrame:
    """Compute the `weight` of each observed (`word`, `label`) pair and the label's `base` term.

    A label's score is the negative log-likelihood of the words under all other categories. Up to a
    constant, this equals the sum of the weights plus one base term per word, so unobserved pairs
    do not need to be stored.
    """
    label_words_df = train_df.select("label", explode("words").alias("word"))
    pair_counts_df = stash(label_words_df.groupBy("word", "label").count())
    word_totals_df = stash(
        pair_counts_df.groupBy("word").agg(F.sum("count").alias("total"))
    )
    vocab_size, smoothed_total = word_totals_df.selectExpr(
        "count(*)", "ifnull(sum(total + 1), 0)"
    ).first()
    base_terms_df = categories_df.select(
        "label", log1p(-col("words") / smoothed_total).alias("base")
    )
    joined_df = join_skewed_lookup(
        join_skewed_lookup(pair_counts_df, word_totals_df, "word", vocab_size),
        base_terms_df,
        "label",
        num_categories,
    )
    weight = -log1p(-col("count") / (col("total") + 1))
    return stash(joined_df.select("word", "label", "base", weight.alias("weight")))


def _predict_labels(datasets_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return the highest-scoring `label` for each `id`, among labels that share a word with it.

    Common words occur in nearly every category. Their weights, up to `BROADCAST_ROWS` rows, are
    broadcast-joined after repartitioning by `id`, to avoid hot keys and shuffling the joined rows.
    """
    frequency_order = [desc("count"), "word"]
    top_words_df = (
        weights_df.groupBy("word")
        .count()
        .orderBy(frequency_order)
        .limit(BROADCAST_ROWS)
    )
    cumulative_rows = F.sum("count").over(Window.orderBy(frequency_order))
    common_words_df = stash(
        top_words_df.select("word", cumulative_rows.alias("rows")).filter(
            f"rows <= {BROADCAST_ROWS}"
        )
    )
    common_words_df = broadcast(common_words_df.select("word"))

    tokens_df = datasets_df.selectExpr(
        "id", "size(words) AS length", "explode(words) AS word"
    )
    rare_weights_df = weights_df.join(common_words_df, "word", "left_anti")
    rare_tokens_df = join_skewed_lookup(
        tokens_df.join(common_words_df, "word", "left_anti"),
        rare_weights_df,
        "word",
        rare_weights_df.count(),
    )
    common_weights_df = weights_df.join(common_words_df, "word").selectExpr(
        "word", "(label, base, weight) AS wide"
    )
    scores_df = (
        tokens_df.join(common_words_df, "word")
        .unionByName(rare_tokens_df, allowMissingColumns=True)
        .repartition("id")
        .join(broadcast(common_weights_df), "word", "left")
        .selectExpr("id", "length", "coalesce(wide, (label, base, weight)) AS vote")
        .groupBy("id", col("vote.label").alias("label"))
        # Round so that nondeterministic floating-point summation order cannot break ties.
        .agg(expr("round(sum(vote.weight) + max(length * vote.base), 9) AS score"))
    )
    return stash(
        scores_df.groupBy("id").agg(expr("max((score, label)).label AS label"))
    )
