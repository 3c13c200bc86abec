"""Test the generic operators against brute-force results on the default and skewed-key paths."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from cupel.operators.bags import diff_bags, replicate_rows
from cupel.operators.components import connected_components
from cupel.operators.joins import as_of_lookup, flag_unknown_keys, lookup_join
from cupel.operators.ordered import Neighbour, RunningTotal, scan_all, scan_groups
from cupel.operators.ranking import dedup
from cupel.operators.similarity import find_similar_pairs
from cupel.operators.skew import BROADCAST_ROWS
from cupel.operators.versions import close_versions
from cupel.session import overridden
from tests.support import to_multiset, create_df, physical_plan


@pytest.fixture
def rng() -> random.Random:
    return random.Random(1)


def generate_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([0, 0, 0, None, rng.randrange(40), rng.randrange(40)])


@pytest.mark.parametrize(("keep", "kept"), [("earliest", "aceg"), ("latest", "bdeh")])
def test_dedup_treats_null_dates_as_earliest_and_breaks_ties(spark, keep, kept):
    ids = [1, 1, 2, 2, 3, 3, None, None]
    years = [20, 21, None, 20, 20, 20, 20, 22]
    df = create_df(spark, zip(ids, "abcdefgh", years), "id int, name string, year int")
    deduped_df = dedup(df.repartition(3), ["id"], "year", keep)
    assert sorted(row.name for row in deduped_df.collect()) == list(kept)


@pytest.mark.parametrize(
    ("basis", "ends"),
    [
        ("next_end", [date(2021, 6, 29), None, None, None, date(2018, 12, 31)]),
        (
            "next_start",
            [date(2020, 12, 31), date(2021, 12, 31), None, None, date(2020, 2, 29)],
        ),
    ],
)
def test_close_versions_derives_end_date_from_next_version_by_start_time(
    spark, basis, ends
):
    versions = [
        (1, "A", datetime(2020, 1, 1), datetime(2020, 6, 30)),
        (2, "A", datetime(2021, 1, 1), datetime(2021, 6, 30)),
        (3, "A", datetime(2022, 1, 1), None),
        (4, "B", datetime(2020, 3, 1, 18), datetime(2019, 1, 1)),
        (5, "B", datetime(2020, 3, 1, 6), None),
    ]
    versions_df = create_df(
        spark, versions, "id int, key string, since timestamp_ntz, until timestamp_ntz"
    )
    closed_df = close_versions(
        versions_df, ["key"], "since", "until", basis, into="last_day"
    )
    assert [row.last_day for row in closed_df.orderBy("id").collect()] == ends


def test_rejects_unsupported_modes(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="keep"):
        dedup(df, ["id"], "id", "newest")
    with pytest.raises(ValueError, match="basis"):
        close_versions(df, ["id"], "id", "id", "next", "end")
    with pytest.raises(ValueError, match="full"):
        lookup_join(df, df, ["id"], "full")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_matches_standard_join(spark, either_scale, rng, how, match_nulls):
    facts = [(generate_skewed_key(rng), rng.randrange(3)) for _ in range(300)]
    labels = {key: f"label {key}" for key in [None, *range(20)]}
    joined = [
        (k, v, labels.get(k) if match_nulls or k is not None else None)
        for k, v in facts
    ]
    expected = {
        "left": joined,
        "inner": [row for row in joined if row[2]],
        "left_semi": [row[:2] for row in joined if row[2]],
        "left_anti": [row[:2] for row in joined if not row[2]],
    }[how]
    left_df = create_df(spark, facts, "key int, value int")
    right_df = create_df(spark, labels.items(), "key int, label string")
    assert to_multiset(
        lookup_join(left_df, right_df, ["key"], how, match_nulls=match_nulls)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("limit", "join"),
    [(10**6, "BroadcastHashJoin"), (15, "BroadcastHashJoin"), (2, "SortMergeJoin")],
    ids=["few known", "few unknown", "many of both"],
)
def test_flag_unknown_keys_selects_join_strategy_by_key_count(spark, rng, limit, join):
    keys = [generate_skewed_key(rng) for _ in range(300)]
    facts_df = create_df(spark, zip(keys), "key int")
    known_keys_df = create_df(spark, zip([None, *range(1, 30), 1]), "key int")
    settings = {BROADCAST_ROWS: str(limit), "spark.sql.autoBroadcastJoinThreshold": "1"}
    with overridden(spark, settings):
        flagged_df = flag_unknown_keys(facts_df, {"is_unknown": known_keys_df})
        assert join in physical_plan(flagged_df)
        assert to_multiset(flagged_df) == to_multiset(
            (key, key not in (None, *range(1, 30))) for key in keys
        )


def test_as_of_lookup_is_exact_inside_and_outside_the_period(spark, either_scale, rng):
    days = [None, *(date(2016, 12, 31) + timedelta(days=n) for n in range(0, 4000, 5))]
    facts = [(generate_skewed_key(rng), rng.choice(days)) for _ in range(2000)]
    versions = {(generate_skewed_key(rng), rng.choice(days)) for _ in range(600)}

    def get_effective_date(key, day):
        start_dates = (
            s for k, s in versions if None not in (k, s, day) and k == key and s <= day
        )
        return max(start_dates, default=None)

    left_df = create_df(spark, facts, "k int, day date")
    right_df = create_df(spark, versions, "k int, since date")
    joined_df = as_of_lookup(
        left_df, right_df, "k", "day", "since", (date(2020, 1, 1), date(2022, 12, 31))
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, day, get_effective_date(key, day)) for key, day in facts
    )


def test_scan_groups_matches_sequential_scan(spark, either_scale, rng):
    rows = [
        (generate_skewed_key(rng), rng.choice([None, 7, 7, rng.randrange(1, 30)]))
        for _ in range(400)
    ]
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1] or 0):
        groups[key].append(value)
    expected = [
        (key, *scan_values)
        for key, values in groups.items()
        for scan_values in zip(
            values,
            range(1, len(values) + 1),
            accumulate(value or 0 for value in values),
            [None, *values],
            [*values[1:], None],
        )
    ]
    measures = {
        "number": RunningTotal(F.lit(1)),
        "so_far": RunningTotal(F.coalesce("value", F.lit(0))),
        "before": Neighbour(F.col("value"), following=False),
        "after": Neighbour(F.col("value"), following=True),
    }
    scanned_df = scan_groups(
        create_df(spark, rows, "key int, value int"), ["key"], ["value"], measures
    )
    assert to_multiset(scanned_df) == to_multiset(expected)


def test_scan_all_assigns_global_row_numbers(spark, either_scale):
    numbered_df = scan_all(
        spark.range(1, 500).repartition(5), ["id"], {"n": RunningTotal(F.lit(1))}
    )
    assert to_multiset(numbered_df) == to_multiset((n, n) for n in range(1, 500))


def test_replicate_rows_emits_requested_number_of_copies(spark, either_scale):
    counts = [0, 1, 5, 6, 23]
    replicated_df = replicate_rows(
        create_df(spark, zip(counts), "times bigint"), F.col("times"), "n"
    )
    assert to_multiset(replicated_df) == to_multiset(
        (times, n + 1) for times in counts for n in range(times)
    )


def test_diff_bags_compares_row_multiplicities(spark):
    old_df = create_df(spark, zip([1, 2, 2, None, 4]), "value int")
    new_df = create_df(spark, zip([2, 3, None, 4]), "value int")
    expected = [(1, 1, 0, "removed"), (2, 2, 1, "recounted"), (3, 0, 1, "added")]
    assert to_multiset(diff_bags(old_df, new_df)) == to_multiset(expected)


def test_connected_components_handles_long_chain_star_and_cycle(
    spark, either_scale, rng
):
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle * 2),
    ]
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert to_multiset(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    ) == to_multiset(expected)


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(2, 1000), (2, 8), (2, 1), (1, 8), (3, 8)]
)
def test_similar_pairs_are_exact_regardless_of_bucket_size(
    spark, rng, max_edits, bucket_size
):
    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "я", "𝒜"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    # Synthetic names with random typos.
    names = ["", "a", "an a", "aaaaaaa", "ana béla", "яна 𝒜ba", "anabel banana-abela"]
    people = [(n, add_typos(rng.choice(names)), rng.randrange(2)) for n in range(250)]
    distances = [
        (a, b, town, edit_distance(name, other_name))
        for (a, name, town), (b, other_name, other_town) in combinations(people, 2)
        if town == other_town
    ]
    people_df = create_df(spark, people, "id bigint, text string, town int")
    pairs_df = find_similar_pairs(people_df, ["town"], max_edits, bucket_size)
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in distances if pair[3] <= max_edits
    )
