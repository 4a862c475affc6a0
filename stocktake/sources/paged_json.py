"""Landed pages of the warehouse system's JSON endpoints, ``{"items": [...], "pages": n}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions import parse_instant
from stocktake.session import bounded_broadcast

_ENVELOPE = "struct<items: array<string>, pages: int>"

#: For each endpoint: our column, the item's field and its type. An ``instant`` is a time written as text.
ENDPOINTS = {
    "containers": {
        "name": ("name", "string"), "descriptor": ("descriptor", "struct<name: string>"),
        "parent_name": ("parentName", "string"), "partition_number": ("partitionNumber", "int"),
        "create_time": ("createTime", "instant"),
    },
    "descriptors": {
        "descriptor_id": ("id", "bigint"), "name": ("name", "string"),
        "usable_for_orders": ("isUsableForOrders", "boolean"), "item_containable": ("isItemContainable", "boolean"),
        "length": ("subDivisionLength", "int"), "width": ("subDivisionWidth", "int"),
        "updated_time": ("updatedTime", "instant"),
    },
    "container_transactions": {
        "txn_id": ("id", "bigint"), "type": ("type", "string"), "parent": ("parentContainer", "string"),
        "bin": ("containerName", "string"), "insert_time": ("insertTime", "instant"),
        "record_time": ("recordTime", "instant"),
    },
    "inventory_transactions": {
        "txn_id": ("id", "bigint"), "type": ("type", "string"), "source": ("sourceContainerName", "string"),
        "destination": ("destinationContainerName", "string"), "item_code": ("itemCode", "string"),
        "quantity": ("quantity", "double"), "insert_time": ("insertTime", "instant"),
        "record_time": ("recordTime", "instant"),
    },
    "audits": {
        "id": ("id", "bigint"), "name": ("name", "string"), "type": ("type", "string"), "status": ("status", "string"),
        "create_time": ("createTime", "instant"), "mhe": ("mhe", "string"), "separate_empty": ("separateEmpty", "boolean"),
    },
}


class PageError(ValueError):
    """A page is missing, repeated with different content or malformed."""


def read_pages(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """``(endpoint, page_no, pages, body)`` of the responses landed below ``folder/endpoint/page_no=N``.

    Each file holds one response. A page that was fetched again lies beside
    the first one in the same folder.
    """
    files = spark.read.text(f"{folder.rstrip('/')}/{endpoint}", wholetext=True)
    return files.select(F.lit(endpoint).alias("endpoint"), F.col("page_no").cast("int").alias("page_no"),
                        F.from_json("value", "struct<pages: int>")["pages"].alias("pages"), F.col("value").alias("body"))


def page_items(pages: DataFrame, endpoint: str) -> DataFrame:
    """``(page_no, item)`` rows, one per item text of every page of ``endpoint``.

    The pages are checked first: their numbers must be exactly ``1..pages``,
    ``pages`` must agree between rows, a page delivered twice must have the
    same body, and every body must be a JSON object with an ``items`` array.
    Any failure raises ``PageError``. Bodies are compared by their hash, and only
    pages that came more than once are gathered by their number.
    """
    rows = pages.where(F.col("endpoint") == endpoint).withColumn(
        "envelope", F.from_json("body", _ENVELOPE))
    per_page = rows.groupBy("page_no").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct(F.sha2("body", 256)).alias("bodies"),
        F.count_if(F.col("envelope.items").isNull()).alias("malformed"),
        F.min("pages").alias("least"), F.max("pages").alias("most"))
    found = per_page.agg(
        F.count(F.lit(1)).alias("numbers"), F.min("page_no").alias("first"), F.max("page_no").alias("last"),
        F.max("bodies").alias("bodies"), F.sum("malformed").alias("malformed"), F.max("deliveries").alias("deliveries"),
        F.min("least").alias("least"), F.max("most").alias("pages")).first()
    if found["numbers"] == 0:
        raise PageError(f"no pages for endpoint {endpoint!r}")
    if found["malformed"]:
        raise PageError(f"{found['malformed']} page bodies of {endpoint!r} are not an object with an items array")
    if found["least"] != found["pages"]:
        raise PageError(f"pages differs between rows of {endpoint!r}")
    if found["bodies"] > 1:
        raise PageError(f"a page of {endpoint!r} was delivered twice with different content")
    if (found["first"], found["last"], found["numbers"]) != (1, found["pages"], found["pages"]):
        raise PageError(f"page numbers of {endpoint!r} are not exactly 1..{found['pages']}")
    if found["deliveries"] > 1:
        repeated = bounded_broadcast(per_page.where("deliveries > 1").select("page_no"))
        rows = rows.join(repeated, "page_no", "left_anti").unionByName(
            rows.join(repeated, "page_no", "left_semi").dropDuplicates(["page_no"]))
    return rows.select("page_no", F.explode("envelope.items").alias("item"))


def typed_items(pages: DataFrame, endpoint: str) -> DataFrame:
    """The rows of an endpoint with the columns that ``ENDPOINTS`` gives it.

    Absent and null fields are null, and unknown ones are ignored. A field of
    another type or a time that cannot be read stops the job. An absent
    ``isUsableForOrders`` is null, but an explicit null means false, so the
    presence of the key is read from the item's own keys.
    """
    fields = ENDPOINTS[endpoint]
    schema = ", ".join(f"{field}: {'string' if kind == 'instant' else kind}" for field, kind in fields.values())
    items = page_items(pages, endpoint).select(
        "item", F.from_json("item", f"struct<{schema}>", {"mode": "FAILFAST"}).alias("i"))
    columns = {name: parse_instant(F.col(f"i.{field}"), strict=True) if kind == "instant" else F.col(f"i.{field}")
               for name, (field, kind) in fields.items()}
    if endpoint == "descriptors":
        given = F.array_contains(F.json_object_keys("item"), "isUsableForOrders")
        columns["usable_for_orders"] = F.when(given, F.coalesce(columns["usable_for_orders"], F.lit(False)))
    return items.select(*(column.alias(name) for name, column in columns.items()))


def descriptors_from_pages(pages: DataFrame) -> DataFrame:
    """Typed descriptor rows with the source's field defaults.

    An absent ``isUsableForOrders`` means true but an explicit null means
    false. Absent or null containable flags are false, absent or null grid sizes 1.
    """
    return typed_items(pages, "descriptors").select(
        "descriptor_id", "name", F.coalesce("usable_for_orders", F.lit(True)).alias("usable_for_orders"),
        F.coalesce("item_containable", F.lit(False)).alias("item_containable"),
        F.coalesce("length", F.lit(1)).alias("length"), F.coalesce("width", F.lit(1)).alias("width"))
