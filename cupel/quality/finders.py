"""Reusable check rules for any table. Comparisons with null do not produce findings."""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.measures import is_inconsistent
from cupel.functions.text import has_leading_space, has_trailing_space, is_padded


@dataclass(frozen=True)
class CheckRule:
    """A declarative check, so that several can be evaluated in a single table scan.

    The rule selects `columns` from the rows matching `where`. If `shown` is None, each matching row
    is a finding. Otherwise rows are grouped by `columns` and counted as `row_count`, and each group
    matching `notable` produces one finding with the `shown` columns.
    """

    columns: Collection[str]
    where: Column | bool = True
    shown: Sequence[Column | str] | None = None
    notable: Column | bool = True

    def find(self, df: DataFrame) -> DataFrame:
        """Evaluate this rule on its own and return its findings."""
        if self.shown is None:
            return df.filter(F.lit(self.where)).select(*self.columns)
        flagged_df = _count_by_check(df, {0: self}).select(
            *self.shown, F.lit(self.notable).alias("_notable")
        )
        return flagged_df.filter("_notable").drop("_notable")


def evaluate_rules(df: DataFrame, rules: Mapping[int, CheckRule]) -> DataFrame:
    """Evaluate numbered rules in a single scan; return `check_no` and JSON `detail` per finding."""

    def build_detail(check_no: int, rule: CheckRule) -> Column:
        detail_json = F.to_json(
            F.struct(*(rule.shown or rule.columns)), {"ignoreNullFields": "false"}
        )
        return F.when((F.col("check_no") == check_no) & rule.notable, detail_json)

    detail = F.coalesce(*(build_detail(*item) for item in rules.items())).alias(
        "detail"
    )
    repeat_count = (
        F.when(_is_row_level_check(rules), F.col("row_count")).otherwise(1).cast("int")
    )
    findings_df = (
        _count_by_check(df, rules)
        .select("check_no", "row_count", detail)
        .dropna(subset="detail")
    )
    return findings_df.select(
        "check_no", F.explode(F.array_repeat("detail", repeat_count)).alias("detail")
    )


def key_violations(key: str) -> CheckRule:
    """Build a rule that reports each null or duplicate `key_value` with its `row_count`."""
    is_violated = F.isnull(key) | (F.col("row_count") > 1)
    return CheckRule(
        [key], shown=[F.col(key).alias("key_value"), "row_count"], notable=is_violated
    )


def is_untrimmed(columns: Sequence[str], trailing: bool = False) -> Column:
    """Return whether any column has a leading space or, if `trailing` is set, a trailing space."""
    predicate = is_padded if trailing else has_leading_space
    return reduce(operator.or_, (predicate(F.col(name)) for name in columns))


def find_untrimmed_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each untrimmed value with its row key and flags for leading and trailing spaces."""
    unpivoted_df = df.select(F.col(key).alias("record_id"), *columns).unpivot(
        "record_id", list(columns), "column_name", "name_text"
    )
    text = F.col("name_text")
    return unpivoted_df.filter(is_padded(text)).select(
        "column_name",
        "record_id",
        text,
        has_leading_space(text).alias("has_leading"),
        has_trailing_space(text).alias("has_trailing"),
    )


def is_out_of_range(
    column: str, low: Any = None, high: Any = None, nulls: bool = False
) -> Column:
    """Return whether the value is below `low`, above `high` or, if `nulls` is set, null."""
    value = F.col(column)
    is_out_of_bounds = (value < F.lit(low)) | (value > F.lit(high))
    return is_out_of_bounds | value.isNull() if nulls else is_out_of_bounds


def is_out_of_order(start_column: str, end_columns: Sequence[str]) -> Column:
    """Return whether `start_column` is later than any of `end_columns`."""
    return F.col(start_column) > reduce(F.least, map(F.col, end_columns))


def inconsistent_measures(amount: str, quantity: str, price: str) -> CheckRule:
    """Build a rule that reports distinct combinations of inconsistent measures.

    A combination is inconsistent if a value is null or non-positive, or amount != quantity * price.
    """
    measures = [amount, quantity, price]
    return CheckRule(measures, is_inconsistent(*map(F.col, measures)), shown=measures)


def code_values(column: str, allowed_values: Collection[str]) -> CheckRule:
    """Build a rule that reports each `code_value` with its `row_count` and an `allowed` flag."""
    is_allowed = F.col(column).isin(*allowed_values).eqNullSafe(True).alias("allowed")
    return CheckRule(
        [column], shown=[F.col(column).alias("code_value"), "row_count", is_allowed]
    )


def distinct_values(column: str) -> CheckRule:
    """Build a rule that reports a column's distinct values, ignoring case and trailing spaces."""
    variants_window = Window.partitionBy("check_no", F.upper(F.rtrim(column)))
    output_columns = [
        F.col(column).alias("shown_value"),
        F.count(column).over(variants_window).alias("spellings"),
        F.sum("row_count").over(variants_window).alias("row_count"),
    ]
    is_first = F.col(column).eqNullSafe(F.min(column).over(variants_window))
    return CheckRule([column], shown=output_columns, notable=is_first)


def _count_by_check(df: DataFrame, rules: Mapping[int, CheckRule]) -> DataFrame:
    """Count matching rows by `check_no` and that check's columns; other columns are set to null."""
    matched_checks = F.array(
        *(F.when(F.lit(rule.where), check_no) for check_no, rule in rules.items())
    )
    checks_by_column = {
        name: [n for n in rules if name in rules[n].columns] for name in df.columns
    }
    group_columns = (
        F.when(F.col("check_no").isin(check_numbers), F.col(name)).alias(name)
        for name, check_numbers in checks_by_column.items()
        if check_numbers
    )
    # Row-level counts are exploded back into rows, so count per partition to keep each task-sized.
    partition_id = F.when(_is_row_level_check(rules), F.col("_task")).alias("_task")
    return (
        df.select("*", F.explode(matched_checks).alias("check_no"))
        .dropna(subset="check_no")
        .withColumn("_task", F.spark_partition_id())
        .groupBy("check_no", partition_id, *group_columns)
        .agg(F.count("*").alias("row_count"))
    )


def _is_row_level_check(rules: Mapping[int, CheckRule]) -> Column:
    return F.col("check_no").isin(
        [n for n, rule in rules.items() if rule.shown is None]
    )
