"""Apply changes and deletions to a loaded warehouse's star schema without a full reload.

The clean tables, both dimensions and the facts share one store and are committed in one batch, so
an interrupted run cannot leave the layers inconsistent. A member whose source rows are all deleted
is soft-deleted (`retired`): it keeps its surrogate key and last values until it is reinserted.

Facts store denormalized dimension attributes (labels) as of write time. A member whose labels have
ever changed is flagged `relabelled`, and its current labels override the stored ones on read. A
customer changing country therefore updates one row regardless of how many order lines they have,
and reading the facts does not require a join with the full dimension.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.conventions import UNKNOWN
from cupel.errors import VerificationError
from cupel.functions.measures import sum_or_zero
from cupel.gold import star
from cupel.incremental import deletions, deliveries, products
from cupel.incremental.customers import STORED_CUSTOMERS
from cupel.incremental.sales import STORED_SALES
from cupel.incremental.timeline import Timeline
from cupel.operators.joins import lookup_join, filter_by_keys, anti_join_aggregated
from cupel.operators.ranking import first_per_group
from cupel.plans.gold import highest_key
from cupel.plans.load_log import LoadLog
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.session import map_concurrently
from cupel.silver.rules import customer_rules
from cupel.silver.tables import (
    clean_sales,
    clean_products_without_end_date,
    with_load_timestamp,
)
from cupel.sources.scratch import materialize
from cupel.sources.store import Batch, State, Store, StoredTable
from cupel.sources.warehouse import BRONZE, SILVER, Table, Warehouse


@dataclass(frozen=True)
class Dimension:
    """A gold dimension: its natural key, surrogate key and the `labels` denormalized into facts."""

    name: str
    table: Table
    key: str
    surrogate: str
    labels: tuple[str, ...]

    @property
    def stored(self) -> StoredTable:
        flag_columns = {"retired": "boolean", "relabelled": "boolean"}
        return StoredTable(
            self.table.name, {**self.table.columns, **flag_columns}, (self.key,)
        )

    @property
    def starting_usage(self) -> StoredTable:
        """The table of line counts for the initial facts, written by a batch that verifies them."""
        keys = {name: self.table.columns[name] for name in (self.key, self.surrogate)}
        return StoredTable(f"{self.table.name}_usage", {**keys, "fact_lines": "bigint"})

    def assigned_keys(self, source: State | DataFrame) -> DataFrame:
        """Return each member's natural and surrogate keys from a state or a dimension DataFrame."""
        members = source.read(self.stored) if isinstance(source, State) else source
        return members.select(self.key, self.surrogate)

    def links(self, state: State) -> DataFrame:
        """Return a lookup from natural key to the surrogate key and labels copied into facts."""
        return state.read(self.stored).select(self.key, self.surrogate, *self.labels)

    def usage(self, facts: DataFrame) -> DataFrame:
        """Aggregate `fact_lines` and `revenue` by natural and surrogate key, including nulls."""
        return facts.groupBy(self.key, self.surrogate).agg(
            F.count("*").alias("fact_lines"),
            sum_or_zero("sales_amount").alias("revenue"),
        )

    def marked(self, members: DataFrame, stored: DataFrame) -> DataFrame:
        """Add the `relabelled` flag to incoming members by comparing them with `stored` rows."""
        labels = F.struct(*self.labels)
        previous = stored.select(self.key, labels.alias("had"), "relabelled")
        is_relabelled = F.isnotnull("had") & (
            F.col("relabelled") | (F.col("had") != labels)
        )
        joined = members.join(previous, self.key, "left")
        return joined.withColumn("relabelled", is_relabelled).drop("had")

    def with_current_labels(self, facts: DataFrame, state: State) -> DataFrame:
        """Replace this dimension's labels in `facts` with their current values from `state`."""
        # Treat a null flag as relabelled: members stored without it may have facts without labels.
        changed = state.read(self.stored).filter(~F.col("relabelled").eqNullSafe(False))
        current = changed.select(self.surrogate, F.struct(*self.labels).alias("now"))
        joined = lookup_join(facts, materialize(current), [self.surrogate])
        labels = {
            name: F.coalesce(f"now.{name}", name, F.lit(UNKNOWN))
            for name in self.labels
        }
        return joined.withColumns(labels).drop("now")


CUSTOMER_DIMENSION = Dimension(
    "customer", star.DIM_CUSTOMERS, "customer_id", "customer_sk", ("country",)
)
PRODUCT_DIMENSION = Dimension(
    "product",
    star.DIM_PRODUCTS,
    "product_key",
    "product_sk",
    ("category", "product_line"),
)
FACTS = StoredTable(
    star.FACT_SALES.name,
    {**star.FACT_SALES.columns, "delivery_date": "date"},
    ("order_number",),
)

# Stored tables that are initialized from a warehouse table plus a null `delivery_date`.
_SOURCE_TABLES = {
    STORED_CUSTOMERS: SILVER[CUSTOMERS],
    STORED_SALES: SILVER[SALES],
    FACTS: star.FACT_SALES,
}


class IncrementalStar:
    """An incremental store based on a warehouse's latest gold load. Each load gets a new store.

    The store is initialized from copies, since a reload or `publish` overwrites the warehouse's
    files. If neither will happen, as in a job's scratch warehouse, set `in_place` to read the
    largest tables without copying them.
    """

    def __init__(self, warehouse: Warehouse, in_place: bool = False):
        load_log = LoadLog(warehouse)
        if not load_log.is_loaded("gold"):
            raise ValueError(f"The gold layer at {warehouse.root.path} is not loaded")
        self.warehouse = warehouse
        self.in_place = in_place
        self.store = Store(
            warehouse.spark, warehouse.folder(f"live/{load_log.last_run('gold')}").path
        )

    def apply(
        self, changes: Mapping[str, DataFrame], deletion_feed: DataFrame
    ) -> list[date]:
        """Apply pending deliveries to the clean tables and star schema, and return their dates.

        `changes` must include the customer and product feeds. Without a sales feed, the facts are
        left unchanged. The batch commits only if the facts reconcile with the clean order lines
        and reference the correct customers and products.
        """
        self._start()
        return deletions.merge_with_deletions(
            self.store, changes, deletion_feed, self._update_gold
        )

    def facts(self) -> DataFrame:
        """Return the fact table with current dimension labels and each line's delivery date."""
        state = self.store.state()
        facts = state.read(FACTS)
        for dimension in (CUSTOMER_DIMENSION, PRODUCT_DIMENSION):
            facts = dimension.with_current_labels(facts, state)
        return facts

    def member_changes(self) -> DataFrame:
        """Return each member's keys, `outcome` and `fact_lines` relative to the initial state."""
        combined = self._changes_of(CUSTOMER_DIMENSION).unionByName(
            self._changes_of(PRODUCT_DIMENSION), allowMissingColumns=True
        )
        keys = ["dimension", CUSTOMER_DIMENSION.key, PRODUCT_DIMENSION.key]
        return combined.select(*keys, *combined.drop(*keys).columns)

    def publish(self, loaded_at: datetime | None = None) -> None:
        """Overwrite the catalog's silver and gold tables with the current state."""
        if self.in_place:
            raise ValueError(
                "Publishing would replace the files that the store reads in place"
            )
        state = self.store.state()
        load_timestamp = loaded_at or datetime.now()
        for name, table in deletions.CLEAN_TABLES.items():
            self.warehouse.replace(
                SILVER[name], with_load_timestamp(state.read(table), load_timestamp)
            )
        for dimension in (CUSTOMER_DIMENSION, PRODUCT_DIMENSION):
            self.warehouse.replace(dimension.table, state.read(dimension.stored))
        self.warehouse.replace(star.FACT_SALES, self.facts())

    def _start(self) -> None:
        read = self.warehouse.read
        tables = deletions.build_initial_tables(
            *map(read, (SILVER[CUSTOMERS], BRONZE[PRODUCTS], SILVER[SALES]))
        )
        tables[FACTS] = deliveries.with_null_delivery_date(read(star.FACT_SALES))
        default_flags = dict.fromkeys(("retired", "relabelled"), F.lit(False))
        for dimension in (CUSTOMER_DIMENSION, PRODUCT_DIMENSION):
            tables[dimension.stored] = read(dimension.table).withColumns(default_flags)
        sources = _SOURCE_TABLES if self.in_place else {}
        locations = {
            table: self.warehouse.location(source) for table, source in sources.items()
        }
        deliveries.initialize_store(
            self.store, tables, in_buckets=False, stored_at=locations
        )

    def _update_gold(
        self, batch: Batch, snapshot: State, timelines: Mapping[str, Timeline]
    ) -> None:
        def upsert_dimension(dimension: Dimension) -> DataFrame:
            if dimension is CUSTOMER_DIMENSION:
                members = self._touched_customers(snapshot, timelines[CUSTOMERS])
            else:
                members = self._touched_products(snapshot, timelines[PRODUCTS])
            stored = snapshot.read(dimension.stored)
            max_stored_key = stored.agg(F.max(dimension.surrogate)).first()[0] or 0
            max_key = max(max_stored_key, highest_key(self.warehouse, dimension.table))
            members = materialize(members)
            matched = lookup_join(
                stored, members.select(dimension.key), [dimension.key], "left_semi"
            )
            matched = materialize(
                matched.select(
                    dimension.key, dimension.surrogate, *dimension.labels, "relabelled"
                )
            )
            existing_keys = matched.select(dimension.key, dimension.surrogate)
            flagged = dimension.marked(members, matched)
            batch.upsert(
                dimension.stored,
                star.with_surrogate_keys(flagged, existing_keys, max_key),
            )
            return dimension.links(batch)

        customer_dim, product_dim = map_concurrently(
            self.store.spark,
            upsert_dimension,
            (CUSTOMER_DIMENSION, PRODUCT_DIMENSION),
            2,
        )
        if SALES in timelines:
            _update_facts(batch, timelines[SALES], customer_dim, product_dim)
        initial_state = self.store.state(deliveries.INITIAL_BATCH)
        _verify_facts(
            batch,
            customer_dim,
            product_dim,
            keep_usage=batch.is_unchanged(FACTS, initial_state),
        )

    def _touched_customers(self, snapshot: State, timeline: Timeline) -> DataFrame:
        """Build a dimension row for each affected customer from its most recently valid record."""
        stored = lookup_join(
            snapshot.read(STORED_CUSTOMERS), timeline.touched(), ["cst_id"], "inner"
        )
        incoming = timeline.last_of_each_delivery().withColumns(customer_rules())
        records = stored.unionByName(incoming.select(*stored.columns))
        latest = materialize(
            first_per_group(records, ["cst_id"], [F.desc_nulls_first("until")])
        )
        erp_tables = (
            self.warehouse.read(SILVER[name]) for name in (DEMOGRAPHICS, LOCATIONS)
        )
        retired_flags = latest.select("cst_id", F.isnotnull("until")).toDF(
            CUSTOMER_DIMENSION.key, "retired"
        )
        return star.build_customer_dimension(latest, *erp_tables).join(
            retired_flags, CUSTOMER_DIMENSION.key
        )

    def _touched_products(self, snapshot: State, timeline: Timeline) -> DataFrame:
        """Build a dimension row for each affected product from its most recently valid versions."""
        stored = clean_products_without_end_date(
            lookup_join(
                snapshot.read(products.RAW_HISTORY), timeline.touched(), ["prd_id"]
            )
        )
        incoming = clean_products_without_end_date(
            timeline.last_of_each_delivery()
        ).select(*stored.columns)
        changed_versions = materialize(stored.dropna(subset="until").union(incoming))
        affected_keys = changed_versions.select("prd_key").distinct()
        versions = changed_versions.union(
            lookup_join(
                stored.filter(F.isnull("until")),
                affected_keys,
                ["prd_key"],
                "left_semi",
            )
        )
        latest = materialize(
            star.get_latest_versions(versions, F.desc_nulls_first("until"))
        )
        retired_flags = latest.select("prd_key", F.isnotnull("until")).toDF(
            PRODUCT_DIMENSION.key, "retired"
        )
        categories = self.warehouse.read(SILVER[CATEGORIES])
        return star.build_product_dimension(latest, categories).join(
            retired_flags, PRODUCT_DIMENSION.key
        )

    def _changes_of(self, dimension: Dimension) -> DataFrame:
        key = dimension.key
        surrogate = dimension.surrogate
        attribute_columns = [
            name for name in dimension.table.columns if name not in (key, surrogate)
        ]
        initial_state = self.store.state(deliveries.INITIAL_BATCH)
        attributes = F.struct(*attribute_columns)
        initial_members = initial_state.read(dimension.stored).select(
            key, surrogate, attributes
        )
        members = self.store.read(dimension.stored)
        if self.store.state().has(dimension.starting_usage):
            # These key pairs are already verified, so either key identifies the same member.
            counts = self.store.read(dimension.starting_usage).dropna(subset=surrogate)
        else:
            # Join counts to the key columns only, so full dimension rows are shuffled just once.
            counts_by_sk = (
                initial_state.read(FACTS)
                .groupBy(surrogate)
                .agg(F.count("*").alias("fact_lines"))
            )
            counts = members.select(key, surrogate).join(counts_by_sk, surrogate)
        outcome = (
            F.when(F.col("retired"), "retired")
            .when(F.isnull("sk_before"), "inserted")
            .when(F.col("before") != attributes, "updated")
            .otherwise("unchanged")
        )
        return (
            members.join(initial_members.toDF(key, "sk_before", "before"), key, "left")
            .join(counts.drop(surrogate), key, "left")
            .select(
                F.lit(dimension.name).alias("dimension"),
                key,
                "sk_before",
                F.col(surrogate).alias("sk_after"),
                outcome.alias("outcome"),
                F.zeroifnull("fact_lines").alias("fact_lines"),
                *attribute_columns,
            )
        )


def _update_facts(
    batch: Batch, timeline: Timeline, customer_dim: DataFrame, product_dim: DataFrame
) -> None:
    """Apply order changes and deletions, and backfill keys for late-arriving dimension members."""
    surrogates = [CUSTOMER_DIMENSION.surrogate, PRODUCT_DIMENSION.surrogate]
    order_key = FACTS.keys
    affected_orders = timeline.touched().select(timeline.key).toDF(*order_key)
    facts = batch.read(FACTS)

    unmatched = facts.filter(
        F.isnull(CUSTOMER_DIMENSION.surrogate) | F.isnull(PRODUCT_DIMENSION.surrogate)
    )
    unmatched = unmatched.select(
        *order_key,
        CUSTOMER_DIMENSION.key,
        PRODUCT_DIMENSION.key,
        F.struct(*surrogates).alias("had"),
    )
    rejoined = star.with_dimensions(
        materialize(unmatched),
        CUSTOMER_DIMENSION.assigned_keys(customer_dim),
        PRODUCT_DIMENSION.assigned_keys(product_dim),
    )
    resolved_orders = materialize(
        rejoined.filter(F.struct(*surrogates) != F.col("had"))
        .select(*order_key)
        .distinct()
    )
    backfill_orders = filter_by_keys(
        resolved_orders, affected_orders, order_key, "left_anti"
    )

    backfill_lines = filter_by_keys(
        facts, backfill_orders, order_key, "left_semi", match_nulls=True
    )
    backfill_lines = backfill_lines.select(*star.ORDER_LINE_COLUMNS, "delivery_date")
    incoming_lines = star.order_lines(
        clean_sales(timeline.delivered().filter(F.isnull("until")))
    )
    order_lines = materialize(
        backfill_lines.union(incoming_lines.select(*backfill_lines.columns))
    )
    updated_facts = star.with_dimensions(order_lines, customer_dim, product_dim)
    batch.upsert(FACTS, updated_facts, removed=affected_orders)


def _verify_facts(
    batch: Batch,
    customer_dim: DataFrame,
    product_dim: DataFrame,
    keep_usage: bool = False,
) -> None:
    """Reconcile fact totals and check referential integrity; save the counts if `keep_usage`."""
    facts = batch.read(FACTS)
    order_lines = star.order_lines(batch.read(STORED_SALES))
    by_customer = CUSTOMER_DIMENSION.usage(facts)
    by_product = materialize(PRODUCT_DIMENSION.usage(facts))
    expected = tuple(order_lines.agg(F.count("*"), sum_or_zero("sales_amount")).first())
    actual = tuple(
        by_product.agg(sum_or_zero("fact_lines"), sum_or_zero("revenue")).first()
    )
    if actual != expected:
        raise VerificationError(
            f"Lines and revenue are {actual}, but {expected} in the clean layer"
        )
    for dimension, usage, members in (
        (CUSTOMER_DIMENSION, by_customer, customer_dim),
        (PRODUCT_DIMENSION, by_product, product_dim),
    ):
        if keep_usage:
            batch.replace(dimension.starting_usage, usage)
            usage = batch.read(dimension.starting_usage)
        referenced_keys = usage.select(dimension.key, dimension.surrogate).dropna(
            subset=dimension.surrogate
        )
        if mismatch := anti_join_aggregated(
            referenced_keys, dimension.assigned_keys(members)
        ).first():
            raise VerificationError(
                f"Facts lead to the wrong {dimension.name}: {mismatch}"
            )
