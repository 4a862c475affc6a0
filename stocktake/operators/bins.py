"""Site containers, the auditable (SKU) bin list and its quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions import normalize_name
from stocktake.operators.descriptors import resolve_descriptors
from stocktake.session import bounded_broadcast


def site_containers(containers: DataFrame, site: str | None) -> DataFrame:
    """Containers whose parent is ``site`` (exact text), as ``(site, bin, bin_type)``.

    ``site=None`` keeps the containers of every site (non-null parent).
    """
    parent = F.col("parent_name")
    kept = containers.where(parent.isNotNull() if site is None else parent == site)
    return kept.select(
        parent.alias("site"),
        F.col("name").alias("bin"),
        F.col("descriptor.name").alias("bin_type"),
        "partition_number",
    )


def sku_bin_list(containers: DataFrame, descriptors: DataFrame, site: str | None) -> DataFrame:
    """The auditable bins of a site: ``(site, bin, bin_type, slot_count, partition_number)``.

    A bin is dropped when its normalised type name equals the normalised
    name of a current order type. Its slot count comes from the current type
    of exactly the same name if that type holds stock and is not for
    orders; any other bin counts one slot.
    """
    current = resolve_descriptors(descriptors)
    order_keys = bounded_broadcast(
        current.where("is_order_type")
        .select(normalize_name("name").alias("name_key"))
        .where(F.col("name_key") != "")
        .distinct())
    slots = bounded_broadcast(
        current.where("is_sku_type").select(F.col("name").alias("sku_name"), "slot_count"))
    bins = site_containers(containers, site).withColumn("name_key", normalize_name("bin_type"))
    kept = bins.join(order_keys, "name_key", "left_anti")
    return (kept.join(slots, kept["bin_type"] == slots["sku_name"], "left")
            .select("site", "bin", "bin_type",
                    F.coalesce("slot_count", F.lit(1)).alias("slot_count"),
                    "partition_number"))


def container_quality_checks(containers: DataFrame, descriptors: DataFrame, site: str) -> DataFrame:
    """Containers whose type data would silently change the report or plan.

    Issues of site containers: ``null_descriptor``, ``null_descriptor_name``,
    ``inexact_descriptor`` (matches a type only after normalising) and
    ``unknown_descriptor``; for the whole table, ``null_parent``.
    """
    names = descriptors.select("name").distinct()
    exact = bounded_broadcast(names.select(F.col("name").alias("exact_name")))
    loose = bounded_broadcast(
        names.select(normalize_name("name").alias("loose_key")).distinct())
    in_site = containers.where(F.col("parent_name") == site).select(
        "name", F.col("descriptor").isNull().alias("no_descriptor"),
        F.col("descriptor.name").alias("descriptor_name"))
    matched = (in_site
               .join(exact, in_site["descriptor_name"] == exact["exact_name"], "left")
               .join(loose, normalize_name(in_site["descriptor_name"]) == loose["loose_key"], "left"))
    issue = (F.when(F.col("no_descriptor"), "null_descriptor")
             .when(F.col("descriptor_name").isNull(), "null_descriptor_name")
             .when(F.col("exact_name").isNotNull(), None)
             .when(F.col("loose_key").isNotNull(), "inexact_descriptor")
             .otherwise("unknown_descriptor"))
    site_issues = (matched.select("name", issue.alias("issue"), "descriptor_name")
                   .where(F.col("issue").isNotNull()))
    orphans = containers.where(F.col("parent_name").isNull()).select(
        "name", F.lit("null_parent").alias("issue"),
        F.col("descriptor.name").alias("descriptor_name"))
    return site_issues.unionByName(orphans)
