"""Tests for warehouse setup and table overwrites."""

from datetime import timedelta

import pytest

from cupel.errors import TextTooLongError
from cupel.plans import jobs
from cupel.schemas import (
    CATEGORIES,
    CLEAN_SCHEMAS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    RAW_SCHEMAS,
    to_spark_type,
)
from cupel.silver.tables import with_load_timestamp
from cupel.sources.warehouse import BRONZE, SILVER, Warehouse
from tests.support import to_multiset, create_df, unique_prefix

BRONZE_LOCATIONS = BRONZE[LOCATIONS]


def create_locations_df(spark, *rows):
    return create_df(spark, rows, RAW_SCHEMAS[LOCATIONS])


def test_setup_creates_twelve_tables_and_preserves_existing_rows(spark, sample):
    silver_schemas = {
        name: {**columns, LOAD_TIMESTAMP_COLUMN: "timestamp_ntz"}
        for name, columns in CLEAN_SCHEMAS.items()
    }
    row_counts = {("bronze", CATEGORIES): 40}
    expected = [
        (
            layer,
            table,
            name,
            position,
            to_spark_type(data_type),
            row_counts.get((layer, table), 0),
        )
        for layer, schemas in (("bronze", RAW_SCHEMAS), ("silver", silver_schemas))
        for table, columns in schemas.items()
        for position, (name, data_type) in enumerate(columns.items(), start=1)
    ]
    assert len(expected) == 71
    assert to_multiset(jobs.simulate_setup(spark, sample)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("job", "columns"),
    [(jobs.rehearse_bronze_tables, 32), (jobs.rehearse_silver_tables, 39)],
)
def test_edge_case_rows_conform_to_table_schemas(spark, odd, job, columns):
    column_metadata = job(spark, odd).collect()
    assert len(column_metadata) == columns
    assert all(column.row_count > 0 for column in column_metadata)


def test_replace_resolves_columns_by_name_and_overwrites_all_rows(spark, warehouse):
    warehouse.replace(
        BRONZE_LOCATIONS, create_locations_df(spark, ("1", "DE"), ("2", "DE"))
    )
    assert (
        warehouse.replace(
            BRONZE_LOCATIONS,
            create_df(spark, [("US", "3")], "cntry string, cid string"),
        )
        == 1
    )
    assert to_multiset(warehouse.read(BRONZE_LOCATIONS)) == to_multiset([("3", "US")])


@pytest.mark.parametrize("text", ["é" * 51, "padded".ljust(60)])
def test_text_exceeding_max_length_raises_and_leaves_table_unchanged(
    spark, warehouse, text
):
    warehouse.replace(BRONZE_LOCATIONS, create_locations_df(spark, ("1", "é" * 50)))
    with pytest.raises(TextTooLongError, match="cntry"):
        warehouse.replace(BRONZE_LOCATIONS, create_locations_df(spark, ("2", text)))
    assert to_multiset(warehouse.read(BRONZE_LOCATIONS)) == to_multiset(
        [("1", "é" * 50)]
    )
    assert warehouse.folder("drafts").names() == []


def test_published_view_and_its_updates_are_visible_to_other_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "owner's data"), unique_prefix())
    other_session = spark.newSession()
    for rows in ([("1", "DE")], [], [("2", "US")]):
        view = warehouse.publish_view(
            "gold", "places", create_locations_df(spark, *rows)
        )
        assert to_multiset(other_session.sql(f"SELECT * FROM {view}")) == to_multiset(
            rows
        )


def test_load_timestamp_defaults_to_current_time(spark, warehouse):
    table = SILVER[LOCATIONS]
    started_at = spark.sql("SELECT localtimestamp()").first()[0]
    warehouse.replace(
        table, with_load_timestamp(create_locations_df(spark, ("1", "Germany")))
    )
    spark.sql(
        f"INSERT INTO {warehouse.declare(table)} (cntry, cid) VALUES ('Norway', '2')"
    )
    loaded_at, inserted_at = (
        row[LOAD_TIMESTAMP_COLUMN]
        for row in warehouse.read(table).orderBy("cid").collect()
    )
    assert started_at < loaded_at < inserted_at < started_at + timedelta(minutes=5)


def test_existing_data_is_readable_with_empty_catalog(spark, tmp_path):
    root = str(tmp_path / "owner's data")
    Warehouse(spark, root, unique_prefix()).replace(
        BRONZE_LOCATIONS, create_locations_df(spark, ("1", "DE"))
    )
    assert Warehouse(spark, root, unique_prefix()).read(BRONZE_LOCATIONS).count() == 1


def test_reset_permanently_empties_all_tables_without_deleting_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), unique_prefix())
    warehouse.replace(BRONZE_LOCATIONS, create_locations_df(spark, ("1", "DE")))
    files_before_reset = set(tmp_path.rglob("*"))
    warehouse.initialize(reset=True)
    assert [column.row_count for column in warehouse.list_columns().collect()] == [
        0
    ] * 71
    assert (
        Warehouse(spark, str(tmp_path), unique_prefix()).read(BRONZE_LOCATIONS).count()
        == 0
    )
    assert files_before_reset <= set(tmp_path.rglob("*"))


def test_different_roots_cannot_share_catalog_prefix(spark, warehouse, tmp_path):
    warehouse.initialize()
    with pytest.raises(ValueError, match="use another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).initialize(reset=True)


def test_rejects_sql_injection_in_prefix(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), "a; b")
