"""Predict repeat-purchase probability to identify customers at risk of churn."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    struct,
    when,
)

from tillhouse.model.branch import CUSTOMER_KEY
from tillhouse.model.period import Period
from tillhouse.storage.scratch import materialize

# The mean interval between orders is smoothed with 30 days, so it is defined for a single order.
FEATURES = (
    "ln(1 + orders)",
    "ln(1 + orders_last_quarter)",
    "ln(1 + orders_last_year)",
    "ln(1 + days_since_first)",
    "ln(1 + days_since_last)",
    "least(days_since_last / 365, 2)",
    "ln(1 + days_since_last * orders / (30 + days_since_first - days_since_last))",
)
REGULARISATION = 0.001
TOLERANCE = 1e-4


def repeat_purchase_odds(orders: DataFrame, period: Period) -> DataFrame:
    """Predict the ``probability`` that each prior buyer purchases again within ``period``.

    To avoid data leakage, a logistic regression is trained on the window of equal length that
    immediately precedes ``period``. ``bought_again`` holds the actual outcome, to the extent that
    ``orders`` covers the period.
    """
    duration = period.end - period.start + timedelta(days=1)
    training_period = Period(period.start - duration, period.end - duration)
    snapshots = materialize(
        orders.groupBy(*CUSTOMER_KEY).agg(
            _features_and_label(training_period).alias("past"),
            _features_and_label(period).alias("present"),
        )
    )
    training_df, scoring_df = (
        snapshots.select(*CUSTOMER_KEY, f"{snapshot_col}.*").filter("orders > 0")
        for snapshot_col in ("past", "present")
    )
    probability = _fit_probability_expr(training_df).alias("probability")
    return scoring_df.select(*CUSTOMER_KEY, "orders", "bought_again", probability)


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Return the fitted model as an expression, or a smoothed base rate if all labels are equal."""
    num_examples, num_positives = examples.agg(
        count("*"), count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))

    features = [expr(feature) for feature in FEATURES]
    training_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=TOLERANCE).fit(training_df)
    # The trailing digits depend on row order, so round them off to make reruns reproducible.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    terms = (feature * weight for feature, weight in zip(features, weights))
    return 1 / (1 + exp(-sum(terms, lit(intercept))))


def _features_and_label(period: Period) -> Column:
    """Build a struct of customer features before ``period`` and the purchase label within it."""
    age_days = when(
        col("sale_date") < period.start, datediff(lit(period.start), "sale_date")
    )
    return struct(
        count(age_days).alias("orders"),
        count_if(age_days <= 92).alias("orders_last_quarter"),
        count_if(age_days <= 365).alias("orders_last_year"),
        F.max(age_days).alias("days_since_first"),
        F.min(age_days).alias("days_since_last"),
        bool_or(period.contains("sale_date")).alias("bought_again"),
    )
