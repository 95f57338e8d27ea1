"""Suggest product categories from the words in product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_if,
    explode,
    max_by,
    posexplode,
    struct,
)

from tillhouse.functions.text import words
from tillhouse.model.branch import PRODUCT_KEY
from tillhouse.operators.groups import last_per_key
from tillhouse.storage.scratch import materialize

# Pseudocount added to the confidence denominator, so that a word seen only once, such as an
# article number, does not get full confidence.
CONFIDENCE_SMOOTHING = 1


def suggest_categories(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict a ``category_name`` and ``confidence`` for each product that is not in ``labels``.

    ``labels`` holds training examples from all branches, with ``product_name`` and
    ``category_name``. Each word predicts its most frequent category, and each product takes its
    highest-confidence prediction. Both values are null only if there are no training examples.
    """
    rules = materialize(learn_word_rules(labels))
    unlabeled = products.join(labels, PRODUCT_KEY, "left_anti")
    product_words = unlabeled.select(
        *PRODUCT_KEY, explode(words("product_name")).alias("word")
    )
    # The empty-string fallback rule matches every product, so joining on it would skew to one task.
    fallback_rule = rules.filter(col("word") == "").select(
        struct("category_name", "confidence")
    )
    fallbacks = unlabeled.select(*PRODUCT_KEY, fallback_rule.scalar().alias("guess"))
    candidates = (
        product_words.join(rules, "word")
        .drop("word")
        .union(fallbacks.select(*PRODUCT_KEY, "guess.*"))
    )
    return last_per_key(candidates, PRODUCT_KEY, "confidence", "category_name")


def learn_word_rules(labels: DataFrame) -> DataFrame:
    """Return each word's most frequent category and the smoothed share of its products in it."""
    labeled = labels.groupBy(*PRODUCT_KEY, "product_name").agg(
        collect_list("category_name").alias("categories")
    )
    return (
        _with_words(labeled)
        .select("word", posexplode("categories").alias("place", "category_name"))
        .groupBy("word", "category_name")
        # Count only the first category so that products in several categories are counted once.
        .agg(count("*").alias("members"), count_if(col("place") == 0).alias("products"))
        .groupBy("word")
        .agg(
            max_by("category_name", struct("members", "category_name")).alias(
                "category_name"
            ),
            (F.max("members") / (F.sum("products") + CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def _with_words(products: DataFrame) -> DataFrame:
    """Explode names into words, adding an empty string as the fallback for names with no known word."""
    return products.withColumn("word", explode(array_append(words("product_name"), "")))
