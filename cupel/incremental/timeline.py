"""Per-key change history of a table, computed for a sequence of deliveries at once.

Within a delivery, deletions are applied after changes. The `until` column is the date of the next
delivery that changes or deletes the key; null means the rows are still current.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.joins import lookup_join
from cupel.operators.ranking import first_per_group
from cupel.sources.scratch import materialize


class Timeline:
    """The change and deletion events of one table. Events with a null key are ignored."""

    def __init__(self, changes: DataFrame, deletions: DataFrame, key: str):
        self.changes, self.key = changes, key
        self._last: DataFrame | None = None
        raw_events = changes.select(
            key, "delivery_date", F.lit(False).alias("deletes")
        ).union(deletions.select(key, "delivery_date", F.lit(True)))
        # The window sees one row per key and delivery, so its partitions stay small.
        key_window = Window.partitionBy(key).orderBy("delivery_date")
        self.events = materialize(
            raw_events.dropna()
            .groupBy(key, "delivery_date")
            .agg(
                F.bool_or("deletes").alias("deleted"),
                (~F.bool_and("deletes")).alias("changed"),
            )
            .withColumn("until", F.lead("delivery_date").over(key_window))
            .withColumn("was_there", ~F.lag("deleted").over(key_window))
        )

    def touched(self) -> DataFrame:
        """Return each changed or deleted key, with the date its stored rows expire as `until`."""
        first_events = self.events.filter(F.isnull("was_there"))
        return first_events.select(self.key, F.col("delivery_date").alias("until"))

    def delivered(self) -> DataFrame:
        """Return changes not deleted in the same delivery, with their expiry date as `until`."""
        upsert_events = self.events.filter(~F.col("deleted")).select(
            self.key, "delivery_date", "until"
        )
        return lookup_join(
            self.changes, upsert_events, [self.key, "delivery_date"], "inner"
        )

    def last_of_each_delivery(self) -> DataFrame:
        """Deduplicate `delivered` to the last change per key and delivery.

        Intended for tables where a key's last change is its only row. The result is cached.
        """
        if self._last is None:
            keys = [self.key, "delivery_date"]
            order_by = [F.desc("change_id")]
            self._last = materialize(first_per_group(self.delivered(), keys, order_by))
        return self._last

    def deletions(self, stored: DataFrame) -> DataFrame:
        """Return each deletion's `key_value`, `delivery_date` and `removed_rows` flag."""
        delete_events = self.events.filter("deleted")
        deleted_keys = delete_events.select(self.key).distinct()
        existing_keys = lookup_join(
            stored.select(self.key), deleted_keys, [self.key], "left_semi"
        ).distinct()
        had_rows = F.col("changed") | F.coalesce(
            "was_there", "was_stored", F.lit(False)
        )
        return delete_events.join(
            existing_keys.withColumn("was_stored", F.lit(True)), self.key, "left"
        ).select(
            F.col(self.key).cast("string").alias("key_value"),
            "delivery_date",
            had_rows.alias("removed_rows"),
        )
