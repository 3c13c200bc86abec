"""Test deliveries with deletions against a sequential replay followed by a full reload."""

from collections import Counter
from dataclasses import dataclass, field

import pytest
from pyspark.sql import functions as F
from cupel.errors import VerificationError
from cupel.gold.star import FACT_SALES
from cupel.incremental import deletions
from cupel.incremental.deliveries import with_null_delivery_date
from cupel.incremental.star import (
    CUSTOMER_DIMENSION,
    FACTS,
    PRODUCT_DIMENSION,
    _verify_facts,
)
from cupel.schemas import CHANGE_TABLES, DELETIONS, RAW_SCHEMAS, SALES
from cupel.sources.extracts import read_deliveries
from cupel.specs import load_specs
from tests.odd_rows import DELIVERY_DATES, generate_edge_case_tables
from tests.support import to_multiset, create_df, run_sql, write_extracts

SPECS = load_specs()


@dataclass
class Replay:
    """Snapshots of the dimension members after each delivery, plus the final table state."""

    members: list[dict] = field(default_factory=list)
    deleted_on: dict = field(default_factory=dict)
    delivered_on: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)
    source: str = ""

    @property
    def last_values(self) -> dict:
        return {
            key: member for members in self.members for key, member in members.items()
        }


@pytest.fixture(scope="module")
def replay(tmp_path_factory) -> Replay:
    inputs = generate_edge_case_tables()
    state = Replay()
    state.tables = {name: inputs[name] for name in RAW_SCHEMAS}
    for day in [None, *DELIVERY_DATES]:
        for key_index, (name, feed) in enumerate(CHANGE_TABLES.items(), start=2):
            rows = [
                row[2:]
                for row in sorted(inputs[feed])
                if row[1] == day and row[2] is not None
            ]
            latest_by_key = {row[0]: row for row in rows}
            state.delivered_on |= {(name, key): day for key in latest_by_key}
            merged = [row for row in state.tables[name] if row[0] not in latest_by_key]
            merged += rows if name == SALES else latest_by_key.values()
            deleted_keys = {
                record[key_index] for record in inputs[DELETIONS] if record[1] == day
            } - {None}
            state.deleted_on |= {
                (name, row[0]): day for row in merged if row[0] in deleted_keys
            }
            state.tables[name] = [row for row in merged if row[0] not in deleted_keys]
        state.source = write_extracts(tmp_path_factory.mktemp("replay"), state.tables)
        state.members.append(
            {
                (dimension.name, member[dimension.key]): member
                for dimension in (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)
                for member in run_sql(
                    state.source, SPECS[dimension.table.name]
                ).to_pylist()
            }
        )
    return state


def assert_members(changes_df, replay: Replay, source: str) -> None:
    initial = replay.members[0]
    final = replay.members[-1]
    fact_counts = Counter()
    for fact in run_sql(source, SPECS["order_lines"]).to_pylist():
        fact_counts.update(
            {
                (dim.name, fact[dim.key])
                for dim in (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)
            }
            & initial.keys()
        )
    actual = {
        (row.dimension, row.product_key or row.customer_id): row
        for row in changes_df.collect()
    }
    assert actual.keys() == replay.last_values.keys()
    assert len(
        {(row.dimension, row.sk_after) for row in actual.values() if row.sk_after}
    ) == len(actual)
    for key, member in replay.last_values.items():
        row = actual[key]
        assert {name: row[name] for name in member} == member
        outcomes = {
            "retired": key not in final,
            "inserted": key not in initial,
            "updated": member != initial.get(key),
        }
        assert row.outcome == next(
            (name for name in outcomes if outcomes[name]), "unchanged"
        )
        assert (row.sk_before, row.fact_lines) == (
            row.sk_after if key in initial else None,
            fact_counts[key],
        )
    seen = {(row.dimension, row.outcome) for row in actual.values()}
    assert seen >= {
        (name, outcome) for name in ("customer", "product") for outcome in outcomes
    }


def assert_facts_match_replay(facts_df, replay: Replay) -> None:
    expected = []
    for line in run_sql(replay.source, SPECS["order_lines"]).to_pylist():
        customer, product = (
            replay.last_values.get((dim.name, line[dim.key]), {})
            for dim in (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)
        )
        attributes = (
            {**customer, **product}.get(name, "n/a")
            for name in ("country", "category", "product_line")
        )
        delivery_date = replay.delivered_on.get((SALES, line["order_number"]))
        expected.append(
            (*line.values(), bool(customer), bool(product), *attributes, delivery_date)
        )
    has_surrogate_key = {
        name: F.isnotnull(name) for name in ("customer_sk", "product_sk")
    }
    assert to_multiset(facts_df.withColumns(has_surrogate_key)) == to_multiset(expected)


def get_changes_up_to(spark, source: str, *delivery_dates):
    changes, deletions_df = read_deliveries(spark, source)
    date_filter = F.col("delivery_date").isin(*delivery_dates)
    return {
        name: df.filter(date_filter) for name, df in changes.items()
    }, deletions_df.filter(date_filter)


@pytest.mark.parametrize(
    "dimension", [CUSTOMER_DIMENSION, PRODUCT_DIMENSION], ids=["customer", "product"]
)
def test_orphaned_fact_fails_verification(spark, store, dimension):
    fact = [7 if name == dimension.surrogate else None for name in FACTS.columns]
    sales_table = deletions.KEYED_TABLES[SALES]
    with pytest.raises(
        VerificationError, match=f"wrong {dimension.name}"
    ), store.batch() as batch:
        batch.replace(FACTS, create_df(spark, [fact] * 2, FACTS.columns))
        batch.replace(
            sales_table,
            create_df(
                spark, [[None] * len(sales_table.columns)] * 2, sales_table.columns
            ),
        )
        _verify_facts(
            batch, CUSTOMER_DIMENSION.links(batch), PRODUCT_DIMENSION.links(batch)
        )


def test_rejects_out_of_order_delivery(spark, odd, store):
    with store.batch() as batch:
        batch.progress["deliveries"] = [DELIVERY_DATES[1].isoformat()]
    with pytest.raises(deletions.OutOfOrderDeliveryError):
        deletions.merge_with_deletions(store, *read_deliveries(spark, odd))
