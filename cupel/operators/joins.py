"""Joins between a large, skewed fact table and a dimension that also grows with the data."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.skew import (
    MAX_HOT_KEYS,
    KeySample,
    broadcast_if_small,
    fits_broadcast,
    group_key,
    get_hot_key_threshold,
    find_hot_keys,
    prepare_for_broadcast,
    estimate_source_bytes,
)
from cupel.sources.scratch import materialize

# Maximum number of times a dimension row is replicated in a salted join.
MAX_SALTS = 8192

# Prune a dimension to the facts' keys only if it is this many times larger than the facts.
_MIN_SIZE_RATIO = 8

# Size of the broadcast Bloom filter in 64-bit words, and the bits each key sets within one word.
_FILTER_WORDS, _BITS_PER_KEY = 1 << 20, 3

# As-of join time slot widths in days: wide by default, narrow for keys with many versions.
_WIDE_SLOT, _NARROW_SLOT = 366, 7
_FEW_VERSIONS_THRESHOLD = 64


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
    sizes_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, or a few disambiguated by `condition`.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled, with hot
    keys salted across several tasks and their dimension rows replicated to each. If the fact table
    is small, as in a micro-batch, the dimension is pruned to the matching keys before the shuffle.

    `how` is left, inner, left_semi or left_anti. `sizes_from` is a table with the same key
    distribution as `facts` that is cheaper to sample, such as the facts before an earlier join.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    dimension, can_broadcast = prepare_for_broadcast(dimension)
    if can_broadcast:
        return _join(facts, F.broadcast(dimension), keys, how, match_nulls, condition)
    dimension = _prune_dimension(dimension, facts.select(*keys).distinct(), match_nulls)
    options = {
        "match_nulls": match_nulls,
        "condition": condition,
        "sizes_from": sizes_from,
    }
    return salted_join(facts, dimension, keys, how, **options)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
    sizes_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Run the salted shuffle path of `lookup_join`, for a dimension about as large as the facts."""
    hot_keys = find_hot_keys(facts if sizes_from is None else sizes_from, keys)
    if hot_keys is None:
        return _join(facts, dimension, keys, how, match_nulls, condition)
    salted = _add_salt(facts, dimension, keys, hot_keys)
    return _join(*salted, [*keys, "_salt"], how, match_nulls, condition).drop("_salt")


def filter_by_keys(
    facts: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Semi- or anti-join facts to a key set that few of them match. Key types must be identical.

    If the key set is too large to broadcast, a Bloom filter rules out most matches without a
    shuffle. Only the fact rows that pass the filter are shuffled for the exact join.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"Sifting cannot be a {how!r} join")
    keys_df, can_broadcast = prepare_for_broadcast(keys_df.select(*keys))
    if keys_df.dtypes != facts.select(*keys).dtypes:
        raise ValueError(
            f"The listed keys {keys_df.dtypes} differ in type from those of the facts"
        )
    if can_broadcast:
        return _join(facts, F.broadcast(keys_df), keys, how, match_nulls)
    index, mask = _bloom_filter_position(keys)
    bloom = materialize(
        keys_df.groupBy(index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    candidates = facts.join(F.broadcast(bloom), might_contain, "left_semi")
    verified = salted_join(candidates, keys_df, keys, how, match_nulls=match_nulls)
    if how == "left_semi":
        return verified
    return verified.union(facts.join(F.broadcast(bloom), might_contain, "left_anti"))


def flag_unknown_keys(
    facts: DataFrame, references: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a named flag per single-column reference table, marking fact keys missing from it.

    Unknown keys are far rarer than known ones. If the known keys are too large to broadcast, the
    unknown keys are computed from the key column alone. If those fit in a broadcast, the facts do
    not need to be shuffled.
    """
    flagged = facts
    marker = F.lit(True).alias("_found")
    for flag_col, reference in references.items():
        (key,), known_keys, unknown_keys = reference.columns, reference.distinct(), None
        if not fits_broadcast(known_keys):
            fact_keys = facts.select(key).dropna().distinct()
            unknown_keys = broadcast_if_small(
                anti_join_aggregated(fact_keys, _prune_dimension(known_keys, fact_keys))
            )
        if unknown_keys is None:
            joined = lookup_join(
                flagged, known_keys.select(key, marker), [key], sizes_from=facts
            )
            is_unknown = F.isnotnull(key) & F.isnull("_found")
        else:
            joined = _join(flagged, unknown_keys.select(key, marker), [key], "left")
            is_unknown = F.isnotnull("_found")
        flagged = joined.withColumn(flag_col, is_unknown).drop("_found")
    return flagged


def anti_join_aggregated(aggregated: DataFrame, right: DataFrame) -> DataFrame:
    """Anti-join an aggregated DataFrame to `right` on all of the latter's columns.

    Uses an outer join and a null filter, because Spark may push an anti join below the aggregation,
    where the keys are still skewed.
    """
    joined = _join(
        aggregated, right.withColumn("_found", F.lit(True)), right.columns, "left"
    )
    return joined.filter(F.isnull("_found")).drop("_found")


def as_of_lookup(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    period: tuple[date, date],
) -> DataFrame:
    """Join each fact to its key's version with the latest `start_col` on or before `date_col`.

    `versions` has one row per key and start date, so a key has at most one version per day. The
    join is on key and time slot, so a fact is compared only with versions valid during its slot.
    Slots are years, or weeks for keys with many versions. They cover `period`, which should contain
    most facts. Facts outside it still match correctly, in an open-ended slot at either end.
    """
    min_date, max_date = period
    valid_versions = versions.dropna(subset=[key, start_col])
    narrow_slot_keys = (
        valid_versions.groupBy(key)
        .count()
        .filter(F.col("count") > _FEW_VERSIONS_THRESHOLD)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, F.lit(_NARROW_SLOT).alias("_width"))
    )

    def with_slot_width(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(narrow_slot_keys), key, "left").fillna(
            _WIDE_SLOT, "_width"
        )

    def get_slot(name: str) -> Column:
        # `least` skips nulls, so a null end date falls in the last slot.
        days = F.greatest(
            F.datediff(F.least(name, F.lit(max_date)), F.lit(min_date)), F.lit(-1)
        )
        return F.floor(days / F.col("_width"))

    valid_to = F.date_sub(
        F.lead(start_col).over(Window.partitionBy(key).orderBy(start_col)), 1
    )
    version_slots = with_slot_width(
        valid_versions.withColumn("_until", valid_to)
    ).withColumn(
        "_slot", F.explode(F.sequence(get_slot(start_col), get_slot("_until")))
    )
    fact_slots = with_slot_width(facts).withColumn("_slot", get_slot(date_col))
    in_range = F.col(date_col).between(F.col(start_col), F.coalesce("_until", date_col))
    joined = lookup_join(
        fact_slots, version_slots.drop("_width"), [key, "_slot"], condition=in_range
    )
    return joined.select(*facts.columns, *versions.drop(key).columns)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on identically named keys, preserving the left side's column order."""
    aliases = {key: f"_partner_{key}" for key in keys}
    on = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    if condition is not None:
        on.append(condition)
    return left.join(right.withColumnsRenamed(aliases), on, how).drop(*aliases.values())


def _bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and bit mask in the Bloom filter."""
    digest = F.xxhash64(*keys)
    offsets = (F.pmod(F.hash(digest, F.lit(i)), 64) for i in range(_BITS_PER_KEY))
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    )
    return F.pmod(digest, _FILTER_WORDS), reduce(lambda a, b: a.bitwiseOR(b), bits)


def _prune_dimension(
    dimension: DataFrame, keys_df: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Semi-join the dimension to `keys_df` if the key set is small enough for this to save work."""
    if estimate_source_bytes(keys_df) * _MIN_SIZE_RATIO < estimate_source_bytes(
        dimension
    ) and fits_broadcast(keys_df):
        return _join(
            dimension, F.broadcast(keys_df), keys_df.columns, "left_semi", match_nulls
        )
    return dimension


def _add_salt(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides: one of several values for hot keys, and 0 for all others."""
    num_tasks = F.ceil(F.col("_hot_rows") / get_hot_key_threshold(facts.sparkSession))
    hot_keys = hot_keys.select(
        "_hot_key", F.least(num_tasks, F.lit(MAX_SALTS)).cast("int").alias("_salts")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), group_key(keys) == F.col("_hot_key"), "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    # Salting by input partition id spreads even identical rows and is deterministic on task retry.
    return (
        with_salt(facts, F.spark_partition_id() % num_salts),
        with_salt(dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
