"""Predict a product's line from its name tokens, category and cost.

Each feature yields a class distribution over the other labelled products that have it. These
distributions are averaged, weighting low-entropy ones much more heavily. Multiplying them, as naive
Bayes does, would double-count correlated features such as name and category.

The model is a count table, so leave-one-out prediction only requires subtracting a product's label.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import lookup_join
from cupel.silver.rules import PRODUCT_LINES
from cupel.sources.scratch import materialize, materialize_with_count

LINE_LABELS = tuple(PRODUCT_LINES.values())

# Additive smoothing pseudocount for each (feature, product line) pair.
_SMOOTHING = 0.5
# A feature's weight is (1 - normalized entropy) to this power, plus a minimum to keep it nonzero.
_SHARPNESS = 4
_MIN_WEIGHT = 1e-12


def predict_product_lines(products: DataFrame) -> DataFrame:
    """Return the `predicted_line` and its `confidence` for each product in the dimension."""
    label = F.col("product_line")
    features_df, labelled_count = materialize_with_count(
        products.select("product_key", label, _extract_features().alias("clues")),
        label.isin(*LINE_LABELS),
    )
    class_shares_df = _with_class_shares(
        features_df.select("product_key", label, F.explode("clues").alias("clue"))
    )
    entropy = -sum(F.col(line) * F.log(line) for line in LINE_LABELS) / math.log(
        len(LINE_LABELS)
    )
    weight = F.pow(1 - entropy, _SHARPNESS) + _MIN_WEIGHT

    def score_class(line: str) -> Column:
        share = F.sum(weight * F.col(line)) / F.sum(weight)
        return F.struct(share.alias("share"), F.lit(line).alias("line"))

    prediction = F.when(
        F.lit(labelled_count > 0), F.greatest(*map(score_class, LINE_LABELS))
    )
    return class_shares_df.groupBy("product_key", label).agg(
        prediction["line"].alias("predicted_line"),
        prediction["share"].alias("confidence"),
    )


def _with_class_shares(features_df: DataFrame) -> DataFrame:
    """Add a column per product line with its smoothed leave-one-out share for the row's feature."""
    is_class = {line: F.col("product_line") == line for line in LINE_LABELS}
    class_counts = F.array(*map(F.count_if, is_class.values())).alias("seen")
    counts_df = materialize(features_df.groupBy("clue").agg(class_counts))
    loo_counts = {
        line: F.col("seen")[index] - is_class[line].cast("int") + _SMOOTHING
        for index, line in enumerate(LINE_LABELS)
    }
    shares = {
        line: count / sum(loo_counts.values()) for line, count in loo_counts.items()
    }
    return lookup_join(features_df, counts_df, ["clue"], "inner").withColumns(shares)


def _extract_features() -> Column:
    name = F.lower(F.coalesce("product_name", F.lit("")))
    tokens = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    cost_band = F.floor(F.log2(F.greatest("cost", F.lit(0)) + 1.0))
    attribute_features = F.array(
        F.concat_ws(" ", F.lit("category:"), "category_id"),
        F.concat_ws(" ", F.lit("cost:"), cost_band),
    )
    return F.array_union(tokens, attribute_features)
