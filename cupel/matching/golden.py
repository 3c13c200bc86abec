"""Golden records for customer identity clusters, built with per-column survivorship rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.conventions import EARLIEST_BIRTHDATE, UNKNOWN
from cupel.functions.text import normalized
from cupel.gold.star import get_erp_attributes
from cupel.matching.customers import build_identity_clusters
from cupel.operators.joins import lookup_join
from cupel.silver.rules import customer_rules
from cupel.sources.scratch import materialize


def build_golden_records(
    raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the latest known CRM value of each column per `master_id`, enriched with ERP data.

    Ties resolve to the smallest value. ERP rows match on any customer number in the cluster and are
    merged as in the customer dimension, except that placeholder birthdates are treated as unknown.
    """
    clusters = materialize(build_identity_clusters(raw_customers))
    cleaned = raw_customers.withColumns(
        {**customer_rules(), "cst_key": normalized(F.col("cst_key"))}
    )
    records = materialize(lookup_join(cleaned, clusters, ["cst_id"], "inner"))
    crm = records.groupBy("master_id", "cluster_size").agg(
        _latest_known("cst_key", "").alias("customer_number"),
        _latest_known("cst_firstname", "").alias("first_name"),
        _latest_known("cst_lastname", "").alias("last_name"),
        _latest_known("cst_marital_status", UNKNOWN).alias("marital_status"),
        _latest_known("cst_gndr", UNKNOWN).alias("gender"),
        F.min("cst_create_date").alias("create_date"),
    )

    cid = normalized(F.col("cid"))
    birthdate = F.col("bdate")
    erp_customers = demographics.withColumns(
        {"cid": cid, "bdate": F.when(birthdate >= EARLIEST_BIRTHDATE, birthdate)}
    )
    # Each customer number belongs to one cluster, so the join key is unique on both sides.
    crm_keys = (
        records.filter(F.col("cst_key") != "").select("master_id", "cst_key").distinct()
    )
    erp = (
        crm_keys.join(
            get_erp_attributes(erp_customers, locations.withColumn("cid", cid)),
            "cst_key",
        )
        .groupBy("master_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("birthdate", "erp_gender", "country")
            )
        )
    )
    return (
        crm.join(erp, "master_id", "left")
        .withColumn("gender", F.coalesce("gender", "erp_gender"))
        .select(*crm.drop("create_date").columns, "birthdate", "country", "create_date")
        .fillna(UNKNOWN, ["marital_status", "gender", "country"])
    )


def _latest_known(col_name: str, unknown_value: str) -> Column:
    create_date = F.col("cst_create_date")
    value = F.col(col_name)
    sort_key = F.struct(
        create_date.isNull(), -F.unix_date(create_date), value.alias("value")
    )
    return F.min(F.when(value != unknown_value, sort_key))["value"]
