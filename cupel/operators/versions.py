"""Validity ranges for tables with multiple versions per key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.ordered import Neighbour, scan_groups

Basis = Literal["next_end", "next_start"]


def close_versions(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    basis: Basis,
    into: str,
) -> DataFrame:
    """Add column `into` with the day before the next version's end or start, depending on `basis`.

    Versions are ordered by `start_col`, then by the remaining columns left to right, nulls first.
    """
    basis_cols = {"next_end": end_col, "next_start": start_col}
    if basis not in basis_cols:
        raise ValueError(f"basis must be 'next_end' or 'next_start', not {basis!r}")
    order_by = [
        start_col,
        *(name for name in df.columns if name not in (*keys, start_col)),
    ]
    day_before = F.date_sub(F.col(basis_cols[basis]).cast("date"), 1)
    return scan_groups(
        df, keys, order_by, {into: Neighbour(day_before, following=True)}
    )


def collapse_history(
    df: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse snapshots into SCD Type 2 versions with `version_no`, `valid_from` and `valid_to`.

    A new version starts whenever a tracked column changes. `df` has one row per key and date, so
    each window partition is bounded by the number of days covered.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state = F.struct(*tracked_cols)
    flagged = df.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(window)))
    return flagged.filter("_changed").select(
        key,
        F.row_number().over(window).alias("version_no"),
        *tracked_cols,
        F.col(date_col).alias("valid_from"),
        F.date_sub(F.lead(date_col).over(window), 1).alias("valid_to"),
    )
