"""Test the models on holdout data, edge cases and datasets too small to train on."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cupel.gold import derived
from cupel.jobs import discover_jobs
from cupel.learning import jobs
from cupel.learning.anomalies import score_lines
from cupel.learning.forecast import forecast_revenue
from cupel.learning.product_lines import LINE_LABELS, predict_product_lines
from cupel.learning.quality_rules import learn_and_evaluate_rules
from cupel.learning.repurchase import repurchase_scores
from cupel.schemas import CLEAN_SCHEMAS, SALES
from cupel.silver.jobs import silver_crm_sales_details
from cupel.specs import load_specs
from tests.support import to_multiset, create_df, run_sql

SPECS = load_specs()
PRODUCT_COLUMNS = "product_key string, product_name string, category_id string, cost int, product_line string"


@pytest.mark.parametrize("job", discover_jobs(jobs).values())
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (jobs.learn_customer_segments, "segment BETWEEN 1 AND 5"),
        (jobs.learn_repurchase_score, "score BETWEEN 0 AND 1 AND bought IS NOT NULL"),
        (jobs.learn_sales_forecast, "forecast BETWEEN 0 AND 1e30"),
        (
            jobs.learn_product_line,
            f"confidence BETWEEN 0 AND 1 AND predicted_line IN {LINE_LABELS}",
        ),
        (jobs.learn_suspicious_sales, "score BETWEEN 0 AND 1e30"),
        (jobs.manual_order_slips, "score BETWEEN 0 AND 1e30"),
        (jobs.learn_quality_rules, "support BETWEEN 0.95 AND 1"),
    ],
)
def test_edge_case_rows_produce_valid_output(spark, odd, at_scale, job, condition):
    assert set(job(spark, odd).selectExpr(condition).collect()) == {(True,)}


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_repurchase_scores_meet_auc_and_brier_thresholds_on_holdout(spark, sample):
    labels_pdf = run_sql(
        sample,
        f"""SELECT customer_id,
            max(order_date) FILTER (order_date < '2024-07-01') AS last_order,
            bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS bought
        FROM ({SPECS["order_lines"]}) WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING last_order IS NOT NULL""",
    ).to_pandas()
    scores_pdf = jobs.learn_repurchase_score(spark, sample).toPandas()
    joined_pdf = labels_pdf.merge(scores_pdf)
    assert len(joined_pdf) == len(labels_pdf) == len(scores_pdf)
    recency_auc = area_under_roc(joined_pdf.last_order, joined_pdf.bought)
    assert area_under_roc(joined_pdf.score, joined_pdf.bought) >= recency_auc - 0.03
    assert (
        (joined_pdf.score - joined_pdf.bought) ** 2
    ).mean() <= 0.8 * joined_pdf.bought.var(ddof=0)


def test_forecast_is_robust_to_single_outlier_month(spark):
    baseline_rows = [
        ("Gear", date(2020 + n // 12, n % 12 + 1, 5), 100) for n in range(48)
    ]
    rows = [*baseline_rows, ("Gear", date(2023, 5, 6), 10**6)]
    facts_df = create_df(
        spark, rows, "category string, order_date date, sales_amount int"
    )
    forecasts = [
        row.forecast for row in forecast_revenue(facts_df, 2020, 2024).collect()
    ]
    assert forecasts == pytest.approx([100] * 12)


@pytest.mark.parametrize(
    ("learn", "cutoff", "columns"),
    [
        (repurchase_scores, date(2024, 7, 1), ["customer_id", "score"]),
        (
            lambda facts_df, cutoff: forecast_revenue(facts_df, 2020, cutoff.year),
            date(2024, 1, 1),
            ["category", "order_month", "forecast"],
        ),
    ],
    ids=["repurchase", "forecast"],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample, learn, cutoff, columns
):
    facts_df = derived.facts(spark, sample, product=["category"])
    with_holdout, without_holdout = (
        [
            row[columns[-1]]
            for row in learn(input_df, cutoff).orderBy(*columns).collect()
        ]
        for input_df in (facts_df, facts_df.where(F.col("order_date") < cutoff))
    )
    assert with_holdout == pytest.approx(without_holdout, rel=1e-6)


def test_product_line_prediction_ignores_own_label(spark):
    def predict_target(*products):
        predictions_df = predict_product_lines(
            create_df(spark, products, PRODUCT_COLUMNS)
        )
        return predictions_df.where("product_key = 'own'").first()[2:]

    training_rows = [(f"P{n}", "Swift Rim", "SP_RM", 10, "Road") for n in range(3)]
    target = ("own", " SWIFT bell", None, None)
    predictions = [
        predict_target(*training_rows, (*target, label)) for label in ("Touring", "n/a")
    ]
    assert predictions[0] == predictions[1] and predictions[0][0] == "Road"
    assert predict_target(("own", None, None, None, "n/a")) == (None, None)


def test_flags_injected_outliers_with_few_false_positives(spark, sample):
    sales_df = silver_crm_sales_details(spark, sample)
    products_df = derived.product_versions(spark, sample)
    baseline = (
        score_lines(sales_df, products_df)
        .orderBy("score")
        .where("score > 0")
        .first()
        .asDict()
    )
    # Synthetic outliers that pass every rule-based quality check.
    overrides = {
        "price": {
            "sls_price": baseline["sls_price"] * 10,
            "sls_sales": baseline["sls_sales"] * 10,
        },
        "quantity": {"sls_quantity": 500, "sls_sales": baseline["sls_price"] * 500},
        "wait": {"sls_ship_dt": baseline["sls_order_dt"] + timedelta(days=200)},
        "order_date": dict.fromkeys(["sls_order_dt", "sls_ship_dt"], date(1990, 1, 1)),
    }
    outliers = [
        {**baseline, **override, "sls_ord_num": name}
        for name, override in overrides.items()
    ]
    outliers_df = create_df(
        spark,
        [[line[name] for name in CLEAN_SCHEMAS[SALES]] for line in outliers],
        CLEAN_SCHEMAS[SALES],
    )
    scored_pdf = score_lines(sales_df.union(outliers_df), products_df).toPandas()
    flagged_signals = scored_pdf[scored_pdf.suspicious].set_index("sls_ord_num").signal
    assert all(flagged_signals[name].startswith(name) for name in overrides)
    assert len(flagged_signals) < 0.01 * len(scored_pdf)


def test_learned_rules_pass_valid_delivery_and_detect_drift(spark):
    def make_valid_row(n: int) -> tuple:
        day = date(2024, 1, 1) + timedelta(days=n % 300)
        units = 1 + n % 5
        price = 10 + n % 7
        order = (n, f"O-{n // 2:04d}", 1000 + n // 2 % 50, "XY"[n % 2])
        return (*order, day, day + timedelta(days=n % 4), units, price, units * price)

    def make_drifted_row(n: int) -> tuple:
        return (
            None,
            f"o{n // 2}",
            n,
            "Z",
            date(2024, 5, 5),
            date(2024, 5, 1),
            -1,
            10,
            5,
        )

    schema = (
        "id bigint, number string, buyer bigint, code string, ordered date, shipped date, "
        "units int, price int, amount int"
    )
    valid_date = date(2025, 1, 8)
    drift_date = date(2025, 1, 15)
    extract_df = create_df(
        spark,
        [*map(make_valid_row, range(2000)), *map(make_drifted_row, range(2))],
        schema,
    )
    delivery_rows = [
        row
        for n in range(100, 300)
        for row in (
            (valid_date, *make_valid_row(n)),
            (drift_date, *make_drifted_row(n)),
        )
    ]
    deliveries_df = create_df(spark, delivery_rows, f"delivery_date date, {schema}")
    results = learn_and_evaluate_rules(
        {"lines": extract_df, "other": extract_df}, {"lines": deliveries_df}
    ).collect()

    assert {row.verdict for row in results if row.table_name == "other"} == {"untested"}
    assert {row.verdict for row in results if row.delivery_date == valid_date} == {
        "holds"
    }
    assert {row.rule for row in results if row.verdict == "broken"} >= {
        "id is not null",
        "the shape of number is one of ['A-9999']",
        "code is one of ['X', 'Y']",
        "units >= 1",
        "ordered <= shipped",
        "amount = units * price",
        "number determines buyer",
    }
    learned_rules = {row.rule for row in results}
    assert "id is unique" in learned_rules
    assert not learned_rules & {
        "number is unique",
        "buyer determines number",
        "shipped <= ordered",
    }


def test_reports_large_value_sets_and_rules_with_insufficient_evidence(spark):
    codes = [f"C{n:02d}" for n in range(30)]
    large_df = create_df(
        spark, zip([*codes * 9, *(f" {code.lower()}" for code in codes)]), "code string"
    )
    small_df = create_df(spark, zip("XXYY"), "code string")
    rules_df = learn_and_evaluate_rules({"many": large_df, "few": small_df}, {}).where(
        "kind = 'value_set'"
    )
    assert to_multiset(rules_df.select("rule", "evidence", "verdict")) == to_multiset(
        [
            (f"code is one of {codes}", 300, "untested"),
            ("code is one of ['X', 'Y']", 4, "too_little_evidence"),
        ]
    )


def test_rules_learned_from_sample_cover_categorical_columns_and_tolerate_growth(
    spark, sample
):
    results = jobs.learn_quality_rules(spark, sample).collect()
    categorical_columns = {
        row.column_name for row in results if row.kind == "value_set"
    }
    assert categorical_columns >= {
        "cst_gndr",
        "cst_marital_status",
        "gen",
        "prd_line",
        "maintenance",
    }
    range_rules = [row for row in results if row.kind == "range"]
    assert not [row for row in range_rules if row.column_name.endswith("_id")]
    assert {row.verdict for row in range_rules if "delivery date" in row.rule} == {
        "holds",
        "untested",
    }
    reused_id_rows = run_sql(
        sample, "SELECT * FROM crm_prd_delta SEMI JOIN crm_prd_info USING (prd_id)"
    )
    assert (
        sum(row.clashes for row in results if row.rule == "prd_id is unique")
        == len(reused_id_rows)
        > 0
    )


@pytest.mark.parametrize(
    ("levels", "expected"), [([100, 200, 300, 400], 500), ([100, 200, 300, 300], 330)]
)
def test_trend_damping_is_selected_by_backtesting_previous_year(
    spark, levels, expected
):
    rows = [
        ("Gear", date(2020 + n // 12, n % 12 + 1, 5), levels[n // 12])
        for n in range(48)
    ]
    facts_df = create_df(
        spark, rows, "category string, order_date date, sales_amount int"
    )
    forecasts = [
        row.forecast for row in forecast_revenue(facts_df, 2020, 2024).collect()
    ]
    assert forecasts == pytest.approx([expected] * 12)


def test_manually_entered_lines_have_higher_anomaly_rate(spark, sample):
    manual_rate, baseline_rate = (
        job(spark, sample).agg(F.avg(F.col("suspicious").cast("int"))).first()[0]
        for job in (jobs.manual_order_slips, jobs.learn_suspicious_sales)
    )
    assert 3 * baseline_rate < manual_rate < 0.2
