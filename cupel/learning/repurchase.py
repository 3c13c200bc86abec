"""Predict repurchase probability with logistic regression on customer order history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.sources.scratch import materialize


def repurchase_scores(facts: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Score how likely each customer who ordered before `cutoff` is to reorder within `months`.

    The model is trained on a snapshot taken `months` earlier, whose labels are known by the cutoff.
    Later order lines only determine `bought`, the ground truth for evaluating `score`.
    """
    histories = materialize(_build_order_histories(facts, cutoff, months))
    score = _fit_score_expression(histories.filter(F.col("asked_on") < cutoff))
    scoring_df = histories.filter(F.col("asked_on") == cutoff)
    return scoring_df.select("customer_id", score.alias("score"), "bought")


def _fit_score_expression(training_df: DataFrame) -> Column:
    """Return the fitted model as a column expression, or a smoothed base rate if labels are all equal."""
    sample_count, positive_count = training_df.agg(
        F.count("*"), F.count_if("bought")
    ).first()
    if positive_count in (0, sample_count):
        return F.lit((positive_count + 1) / (sample_count + 2))
    features = _build_features()
    labelled_df = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(labelled_df)
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    log_odds = model.intercept + sum(weight * feature for weight, feature in terms)
    return 1 / (1 + F.exp(-log_odds))


def _build_order_histories(facts: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Build each customer's order history and label as of the training and scoring dates."""
    order_date = F.col("order_date")
    as_of = F.col("asked_on")
    days_ago = F.when(order_date < as_of, F.datediff(as_of, order_date))
    snapshot_dates = F.array(F.add_months(F.lit(cutoff), -months), F.lit(cutoff))
    return (
        facts.select("customer_id", order_date)
        .dropna()
        .distinct()
        .withColumn("asked_on", F.explode(snapshot_dates))
        .groupBy("customer_id", "asked_on")
        .agg(
            F.min(days_ago).alias("recency"),
            F.max(days_ago).alias("tenure"),
            F.count(days_ago).alias("visits"),
            F.count_if(days_ago <= 365).alias("visits_last_year"),
            F.bool_or(
                (order_date >= as_of) & (order_date < F.add_months(as_of, months))
            ).alias("bought"),
        )
        .filter(F.col("visits") > 0)
    )


def _build_features() -> list[Column]:
    recency = F.col("recency")
    tenure = F.col("tenure")
    visits = F.col("visits")
    # Expected number of visits since the last order, at the customer's historical rate.
    missed_visits = recency * visits / (tenure - recency + 90)
    values = (recency, tenure, visits, F.col("visits_last_year"), missed_visits)
    return [F.sqrt(recency), *map(F.log1p, values)]
