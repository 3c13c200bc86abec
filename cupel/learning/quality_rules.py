"""Learn data quality rules from a full extract and evaluate them on later deliveries.

A candidate is kept if nearly all extract rows pass it; raw data is too dirty to require every row.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.conventions import AS_OF
from cupel.functions.measures import sum_or_zero
from cupel.learning.rule_candidates import Rule, suggest_rules
from cupel.operators.bags import union_all
from cupel.session import map_concurrently
from cupel.sources.literals import create_literal_df

# Minimum expected violation rate, even for rules with no violations in the extract.
_MIN_VIOLATION_RATE = 0.001

_RULE_COLUMNS = {
    "table_name": "string",
    "kind": "string",
    "column_name": "string",
    "rule": "string",
}


def learn_and_evaluate_rules(
    extracts: Mapping[str, DataFrame],
    deliveries: Mapping[str, DataFrame],
    min_support: float = 0.95,
    min_evidence: int = 30,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return one row per learned rule and delivery, or a single row if no delivery tests the rule.

    `evidence` is the number of extract rows the rule applies to, and `support` is the fraction of
    those that pass. Below `min_evidence` rows the rule may hold by chance, so its `verdict` is
    "too_little_evidence". Otherwise the verdict is "broken" if a delivery has significantly more
    violations than the support predicts, and "holds" or "untested" if not.

    For cross-row rules, `clashes` counts delivered rows that conflict with the extract, for example
    by reusing one of its IDs. These may be corrections, so they do not count as violations.
    """

    def evaluate_table(table: str) -> DataFrame:
        df = extracts[table].withColumn("delivery_date", F.lit(None).cast("date"))
        if table in deliveries:
            df = df.unionByName(deliveries[table].select(*df.columns))
        return _count_violations(
            table, df, suggest_rules(extracts[table], min_support, as_of)
        )

    spark = next(iter(extracts.values())).sparkSession
    counts_df = union_all(
        map_concurrently(spark, evaluate_table, extracts, len(extracts))
    )

    no_delivery = F.isnull("delivery_date")
    tested_rows = F.col("tested_rows")
    evidence = F.max(F.when(no_delivery, tested_rows))
    support = 1 - F.try_divide(
        F.max(F.when(no_delivery, F.col("violations"))), evidence
    )
    outcome = F.when(
        ~no_delivery, F.struct("delivery_date", tested_rows, "violations", "clashes")
    )
    learned_rules = (
        counts_df.groupBy(*_RULE_COLUMNS)
        .agg(
            support.alias("support"),
            evidence.alias("evidence"),
            F.collect_list(outcome).alias("all"),
        )
        .filter(F.col("support") >= min_support)
        .select(*_RULE_COLUMNS, "support", "evidence", F.inline_outer("all"))
    )
    # Tolerate twice the expected violations, plus three standard deviations for small deliveries.
    expected = tested_rows * F.greatest(
        1 - F.col("support"), F.lit(_MIN_VIOLATION_RATE)
    )
    is_broken = F.col("violations") > 2 * expected + 3 * F.sqrt(expected + 1)
    verdict = (
        F.when(F.col("evidence") < min_evidence, "too_little_evidence")
        .when(no_delivery, "untested")
        .when(is_broken, "broken")
        .otherwise("holds")
    )
    return learned_rules.withColumn("verdict", verdict)


def _count_violations(table: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count `tested_rows`, `violations` and `clashes` per rule and delivery.

    A null `delivery_date` identifies the full extract.
    """

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("rows")))

    group_keys = dict.fromkeys(rule.group_by for rule in rules)
    counts_df = (
        union_all(_count_outcomes(df, rules, key) for key in group_keys)
        .filter(F.isnotnull("obeys") | F.col("clashes"))
        .groupBy("rule_no", "delivery_date")
        .agg(
            count_rows_where(F.isnotnull("obeys")).alias("tested_rows"),
            count_rows_where(~F.col("obeys")).alias("violations"),
            count_rows_where(F.col("clashes")).alias("clashes"),
        )
    )
    rule_rows = [
        (n, table, rule.kind, rule.column_name, rule.text)
        for n, rule in enumerate(rules)
    ]
    rules_df = create_literal_df(
        df.sparkSession, rule_rows, {"rule_no": "int", **_RULE_COLUMNS}
    )
    return counts_df.join(rules_df, "rule_no")


def _count_outcomes(df: DataFrame, rules: Sequence[Rule], key: str | None) -> DataFrame:
    """Count rows per outcome for all rules that group by `key`, in a single pass."""
    selected_rules = {
        rule_no: rule for rule_no, rule in enumerate(rules) if rule.group_by == key
    }
    # After aggregation each key has one row per delivery, so window partitions stay small.
    key_window = Window.partitionBy("key")
    is_extract = F.isnull("delivery_date")

    def evaluate_rule(rule: Rule) -> Column:
        has_conflict = F.lit(False)
        if rule.clashes:
            has_conflict = rule.clashes(
                rule.summary, F.max(F.when(is_extract, rule.summary)).over(key_window)
            )
        return F.struct(rule.test.alias("obeys"), has_conflict.alias("clashes"))

    pattern = F.array(*map(evaluate_rule, selected_rules.values())).alias("pattern")
    if key is None:
        evaluated_df = df.select("delivery_date", F.lit(1).alias("rows"), pattern)
    else:
        groups = (
            df.dropna(subset=key)
            .withColumn("key", F.col(key))
            .groupBy("delivery_date", "key")
        )
        evaluated_df = groups.agg(F.count("*").alias("rows"), pattern)
    # There are few distinct outcome patterns, so aggregate them before exploding.
    patterns_df = evaluated_df.groupBy("delivery_date", "pattern").agg(
        F.sum("rows").alias("rows")
    )
    outcomes_by_rule = F.map_from_arrays(F.lit(list(selected_rules)), "pattern")
    exploded_df = patterns_df.select(
        "*", F.explode(outcomes_by_rule).alias("rule_no", "outcome")
    )
    return exploded_df.select("delivery_date", "rows", "rule_no", "outcome.*")
