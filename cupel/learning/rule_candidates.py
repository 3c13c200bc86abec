"""Generate candidate data quality rules from a table's column statistics.

Row-level rules cover nullability, ranges, allowed values, formats and relations between columns.
Cross-row rules cover uniqueness and functional dependencies. Only a few quantiles and the frequent
values of each column are collected to the driver.

Rules should remain valid as new data arrives. So 64-bit columns, which hold IDs, get no range rule,
and a date's upper bound is always relative to its delivery date.
"""

import operator
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import int_to_date
from cupel.functions.text import normalized, shape

# Values and formats rarer than this are treated as noise, as is this fraction of each range tail.
_NOISE_SHARE = 0.01
_QUANTILE_ACCURACY = 1000
_EPOCH = date(1970, 1, 1)

# Only an extract's latest rows show how far in the future a date, such as a due date, can be. So
# dates up to this many days ahead are not treated as noise, even if rare.
_PLAUSIBLE_LEAD_DAYS = 90


@dataclass(frozen=True)
class Rule:
    """A rule's description and predicate: `test` is true on a pass and null if not applicable.

    If `group_by` is set, `test` and `summary` are aggregates over rows grouped by that column.
    `clashes` takes the `summary` of a delivery and that of the extract, and returns whether they
    conflict.
    """

    kind: str
    column_name: str
    text: str
    test: Column
    group_by: str | None = None
    summary: Column | None = None
    clashes: Callable[[Column, Column], Column] | None = None


@dataclass(frozen=True)
class _ColumnQuantiles:
    """Quantiles of a numeric column, or of a date column in days since the epoch."""

    name: str
    value: Column = field(compare=False)
    is_date: bool
    low: int
    lower_quartile: int
    upper_quartile: int
    high: int

    def mostly_meets(self, low: int, high: int) -> bool:
        return self.lower_quartile <= high and low <= self.upper_quartile


def suggest_rules(df: DataFrame, min_support: float, as_of: date) -> list[Rule]:
    """Return candidate rules for a table extracted on `as_of`."""
    dtypes = dict(df.dtypes)
    string_columns = [name for name in dtypes if dtypes[name] == "string"]
    range_columns = [
        name for name in dtypes if dtypes[name] not in ("string", "bigint")
    ]
    profiles = _compute_quantiles(df, range_columns, as_of) if range_columns else []
    rules = [
        *(
            Rule("required", name, f"{name} is not null", F.isnotnull(name))
            for name in dtypes
        ),
        *_allowed_value_rules(df, string_columns, min_support),
        *_range_rules(profiles, as_of),
        *_relation_rules(profiles),
    ]
    categorical_columns = {
        rule.column_name for rule in rules if rule.kind == "value_set"
    }
    for name, dtype in dtypes.items():
        if dtype in ("string", "bigint") and name not in categorical_columns:
            rules += _functional_dependency_rules(
                name, [other for other in dtypes if other != name]
            )
    return rules


def _normalize_code(text: Column) -> Column:
    return F.nullif(normalized(text), F.lit(""))


def _allowed_value_rules(
    df: DataFrame, columns: list[str], min_support: float
) -> Iterator[Rule]:
    """Yield a value set rule, or else a format rule, for each string column with enough support.

    Values are trimmed and uppercased before comparison, and blanks are treated as null.
    """
    frequent_items = _find_frequent_items(df, columns) if columns else {}
    for name in columns:
        for kind, subject, value in (
            ("value_set", name, _normalize_code(F.col(name))),
            ("format", f"the shape of {name}", shape(F.col(name))),
        ):
            allowed = frequent_items[name, kind]
            if sum(allowed.values()) >= min_support:
                yield Rule(
                    kind,
                    name,
                    f"{subject} is one of {sorted(allowed)}",
                    value.isin(*allowed),
                )
                break


def _find_frequent_items(
    df: DataFrame, columns: list[str]
) -> dict[tuple[str, str], dict[str, float]]:
    """Return the share of each value and format above the noise threshold, by column and kind.

    The shares in each group sum to at most 1, which bounds the number of items collected.
    """
    value = F.col("value")
    items_by_kind = F.map_from_arrays(
        F.lit(["value_set", "format"]), F.array(_normalize_code(value), shape(value))
    )
    counts_df = (
        df.unpivot([], columns, "name", "value")
        .groupBy("name", "value")
        .count()
        .select("name", F.explode(items_by_kind).alias("kind", "item"), "count")
        .dropna()
        .groupBy("name", "kind", "item")
        .agg(F.sum("count").alias("rows"))
    )
    # Safe to broadcast: there are only two totals per column.
    totals_df = F.broadcast(
        counts_df.groupBy("name", "kind").agg(F.sum("rows").alias("filled"))
    )
    shares_df = counts_df.join(totals_df, ["name", "kind"]).withColumn(
        "share", F.expr("rows / filled")
    )
    frequent_items = defaultdict(dict)
    for row in shares_df.filter(
        (F.col("rows") > 1) & (F.col("share") > _NOISE_SHARE)
    ).collect():
        frequent_items[row.name, row.kind][row.item] = row.share
    return frequent_items


def _compute_quantiles(
    df: DataFrame, columns: Sequence[str], as_of: date
) -> list[_ColumnQuantiles]:
    """Compute quantiles per column. Integers are treated as dates if most parse as yyyyMMdd."""
    probabilities = [_NOISE_SHARE, 0.25, 0.75, 1 - _NOISE_SHARE]
    column_exprs = {}
    for name, dtype in df.select(*columns).dtypes:
        is_numeric = dtype not in ("date", "timestamp_ntz")
        day = F.unix_date(
            int_to_date(F.col(name)) if is_numeric else F.col(name).cast("date")
        )
        column_exprs[name] = (F.col(name) if is_numeric else day), day

    def summarize(number: Column, day: Column) -> Column:
        quantiles = (
            F.percentile_approx(expr, probabilities, _QUANTILE_ACCURACY)
            for expr in (number, day)
        )
        latest = F.max(F.when(day <= (as_of - _EPOCH).days + _PLAUSIBLE_LEAD_DAYS, day))
        return F.struct(2 * F.count(day) > F.count(number), F.array(*quantiles), latest)

    profiles = []
    stats_row = df.agg(*(summarize(*exprs) for exprs in column_exprs.values())).first()
    for name, (is_date, quantiles, latest) in zip(columns, stats_row, strict=True):
        if quantiles[is_date]:
            *lower, high = quantiles[is_date]
            high = max(high, latest) if is_date and latest else high
            profiles.append(
                _ColumnQuantiles(
                    name, column_exprs[name][is_date], is_date, *lower, high
                )
            )
    return profiles


def _range_rules(profiles: Sequence[_ColumnQuantiles], as_of: date) -> Iterator[Rule]:
    delivery_day = F.unix_date(F.coalesce("delivery_date", F.lit(as_of)))
    for profile in profiles:
        name, value, low, high = profile.name, profile.value, profile.low, profile.high
        if profile.is_date:
            lead_days = max(0, high - (as_of - _EPOCH).days)
            bounds = {
                f">= {_EPOCH + timedelta(days=low)}": value >= low,
                f"<= the delivery date + {lead_days} days": value
                <= delivery_day + lead_days,
            }
        else:
            bounds = {f">= {low}": value >= low, f"<= {high}": value <= high}
        yield from (
            Rule("range", name, f"{name} {text}", test) for text, test in bounds.items()
        )


def _relation_rules(profiles: Sequence[_ColumnQuantiles]) -> Iterator[Rule]:
    """Yield `a <= b` and `a = b * c` rules whose two sides have similar magnitudes.

    Orderings between columns of different magnitudes would hold trivially.
    """
    for a, b in permutations(profiles, 2):
        if a.is_date == b.is_date and a.mostly_meets(
            b.lower_quartile, b.upper_quartile
        ):
            yield Rule("order", a.name, f"{a.name} <= {b.name}", a.value <= b.value)
    numeric_profiles = [profile for profile in profiles if not profile.is_date]
    for b, c in combinations(numeric_profiles, 2):
        quartiles = (
            b.lower_quartile * c.lower_quartile,
            b.upper_quartile * c.upper_quartile,
        )
        for a in numeric_profiles:
            if a not in (b, c) and a.mostly_meets(*quartiles):
                test = a.value == b.value * c.value.cast("double")
                yield Rule("product", a.name, f"{a.name} = {b.name} * {c.name}", test)


def _functional_dependency_rules(
    key: str, other_columns: Sequence[str]
) -> Iterator[Rule]:
    row_count = F.count("*")
    yield Rule(
        "unique",
        key,
        f"{key} is unique",
        row_count == 1,
        key,
        row_count,
        lambda _, extract_count: extract_count > 0,
    )
    for dependent in other_columns:
        # Hashing keeps the aggregation on fixed-width values. Only repeated keys count as evidence.
        value_hash = F.when(F.isnotnull(dependent), F.xxhash64(dependent))
        is_consistent = F.when(
            F.count(dependent) > 1, F.min(value_hash) == F.max(value_hash)
        )
        text = f"{key} determines {dependent}"
        yield Rule(
            "dependency",
            dependent,
            text,
            is_consistent,
            key,
            F.min(value_hash),
            operator.ne,
        )
