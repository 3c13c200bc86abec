"""Detect order lines that pass validation but are outliers for their product or customer."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import join_true_condition_names
from cupel.operators.joins import lookup_join
from cupel.operators.projection import with_columns_once
from cupel.quality.gate import line_validation_rules
from cupel.sources.scratch import materialize

# Prior weight, in order lines, for shrinking a group's variance towards the baseline variance.
_PRIOR_LINES = 10


@dataclass(frozen=True)
class Signal:
    """An order line feature, as a SQL expression, compared within a product or customer group.

    `least_spread` is a floor on the standard deviation, so small differences are never flagged,
    even in groups with near-zero variance.
    """

    name: str
    measure: str
    least_spread: float


_LOG_QUANTITY = "ln(sls_quantity)"
_SQRT_SHIPPING_DELAY = "sqrt(datediff(sls_ship_dt, sls_order_dt))"
_PRODUCT, _CUSTOMER = "sls_prd_key", "sls_cust_id"
SIGNALS = {
    _PRODUCT: (
        Signal("price_for_product", "ln(sls_price)", 0.1),
        Signal("quantity_for_product", _LOG_QUANTITY, 0.3),
        Signal("wait_for_product", _SQRT_SHIPPING_DELAY, 0.5),
        Signal("order_date_for_product", "unix_date(sls_order_dt) / 365", 0.25),
    ),
    _CUSTOMER: (
        Signal("quantity_for_customer", _LOG_QUANTITY, 0.3),
        Signal("wait_for_customer", _SQRT_SHIPPING_DELAY, 0.5),
    ),
}


def score_lines(
    sales: DataFrame, products: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return valid order lines of known products with `score`, top `signal` and `suspicious` flag.

    The score is the line's largest absolute leave-one-out z-score across its product and customer
    signals. Excluding the line from the group statistics stops an outlier from masking itself by
    inflating the variance. A line with no others to compare against scores 0.
    """
    validated = with_columns_once(
        sales, {"faults": join_true_condition_names(line_validation_rules())}
    )
    valid_lines = validated.filter(F.col("faults") == "").select(*sales.columns)
    product_keys = products.select(F.col("prd_key").alias(_PRODUCT)).distinct()
    moments = {
        key: valid_lines.groupBy(key).agg(*map(_moments, SIGNALS[key]))
        for key in SIGNALS
    }
    # Unknown products get no statistics, so their lines are dropped below without an extra join.
    moments[_PRODUCT] = moments[_PRODUCT].join(product_keys, _PRODUCT)

    # Group statistics are wider than the line itself, so carry only the max z-score between joins.
    # Join customers first, as they are the first to exceed the broadcast threshold.
    scored, previous_max = valid_lines, []
    for key in (_CUSTOMER, _PRODUCT):
        group_stats = materialize(moments[key])
        signals = SIGNALS[key]
        baseline_variances = group_stats.agg(*map(_baseline_variance, signals)).first()
        max_z_score = F.greatest(
            *previous_max, *map(_z_score, signals, baseline_variances)
        )
        joined = lookup_join(scored, group_stats, [key], "inner", sizes_from=sales)
        scored = joined.select(*valid_lines.columns, max_z_score.alias("worst"))
        previous_max = ["worst"]

    score = F.coalesce("worst.distance", F.lit(0.0))
    return scored.select(
        *valid_lines.columns,
        score.alias("score"),
        F.when(score > 0, F.col("worst.signal")).alias("signal"),
        (score >= threshold).alias("suspicious"),
    )


def _moments(signal: Signal) -> Column:
    value = F.expr(signal.measure)
    return F.struct(
        F.count(value).alias("lines"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count(value)).alias("squares"),
    ).alias(signal.name)


def _baseline_variance(signal: Signal) -> Column:
    """Return the approximate 75th percentile of group variances, which is robust to outliers."""
    stats = F.col(signal.name)
    variance = F.when(stats["lines"] > 1, stats["squares"] / (stats["lines"] - 1))
    return F.coalesce(F.percentile_approx(variance, 0.75), F.lit(0.0))


def _z_score(signal: Signal, usual_variance: float) -> Column:
    stats = F.col(signal.name)
    n = F.when(stats["lines"] > 1, stats["lines"])
    # This line's contribution to the group's sum of squared deviations.
    contribution = F.pow(F.expr(signal.measure) - stats["mean"], 2) * n / (n - 1)
    smoothed_variance = (
        stats["squares"] - contribution + _PRIOR_LINES * usual_variance
    ) / (n - 2 + _PRIOR_LINES)
    z_score = F.sqrt(
        contribution / F.greatest(smoothed_variance, F.lit(signal.least_spread**2))
    )
    return F.struct(z_score.alias("distance"), F.lit(signal.name).alias("signal"))
