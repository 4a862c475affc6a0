"""Allow and block lists of web addresses.

A rule is a host and a path, such as ``example.com/de/``. It fits a page on
its host or any subdomain whose path starts with the rule's path. A blocked
Bloom filter of the listed addresses passes the few pages that may fit a rule
to an exact join, which removes the filter's false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.bloom import BlockedBloom
from stocktake.session import bounded_broadcast, saved

#: Filter bits for each rule, and the most memory (in 64-bit words, 256 MB) that the filter takes on a worker.
#: Beyond 130 million rules it lets more false hits through to the join, which removes them.
RULE_BITS, FILTER_WORDS = 16, 1 << 25
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; empty for null or relative ones."""
    parts = r"://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _candidates(host: Column, path: Column, depths: list[int], lengths: list[int]) -> Column:
    """Every address that a fitting rule could have: parent hosts times path starts.

    Only hosts of as many labels, and starts of as many characters, as some rule has.
    """
    labels = F.length(host) - F.length(F.translate(host, ".", "")) + 1
    hosts = F.filter(F.array(*(F.when(labels >= n, F.substring_index(host, ".", -n)) for n in depths)), lambda h: h.isNotNull())
    sizes = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        sizes, lambda n: F.struct(h.alias("h"), F.substring(path, F.lit(1), n).alias("p")))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every row of ``pages``.

    ``rules`` has columns host, path and verdict. Of several fitting rules the
    longest (host and path together, then host) decides; of equal ones the
    smallest verdict. Pages without a fitting rule get ``default`` and a null
    rule. Null and relative addresses have an empty host and path, which only
    a rule with both empty could fit. Repeated rows each keep their row; other
    columns of ``pages`` are not read.

    Rules without host or path count as empty text. Only pages that pass the
    filter are joined and regrouped, so pages of one busy site move only if
    the site is listed. The filter is built where the rules are and grows with
    their number.
    """
    rules = (rules.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("host", "path")), "verdict")
             .groupBy("host", "path").agg(F.min("verdict").alias("rule_verdict")))
    rules = saved(rules, "url-rules")
    n_rules, depths, lengths = rules.agg(
        F.count(F.lit(1)), F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    bloom = BlockedBloom.of_column(rules.select(F.xxhash64("host", "path")),
                                   words=min(FILTER_WORDS, 8 * (1 + n_rules * RULE_BITS // 512)))

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(3)
            hits = np.flatnonzero(bloom.test(keys.flatten().to_numpy()))
            ends = np.cumsum(pc.list_value_length(keys).to_numpy())
            row = np.searchsorted(ends, hits, "right")
            place = hits - np.append(0, ends)[row] + 1
            cuts = np.searchsorted(row, np.arange(len(ends) + 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.ListArray.from_arrays(cuts.astype(np.int32), place.astype(np.int32))],
                ["id", "host", "path", "hits"])

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    candidates = _candidates(F.col("host"), F.col("path"), sorted(depths) or [1], sorted(lengths) or [0])
    kind = pages.schema[id_col].dataType.simpleString()
    judged = judged.withColumn("keys", F.transform(candidates, lambda x: F.xxhash64(x["h"], x["p"]))).mapInArrow(
        passed, f"id {kind}, host string, path string, hits array<int>")

    names = (F.col("id").alias(id_col), "host", "path")
    clear = judged.filter(F.size("hits") == 0).select(
        *names, F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    # Possible hits: look every candidate up, then keep the longest listed one per page.
    doubtful = judged.filter(F.size("hits") > 0).withColumn("row", F.monotonically_increasing_id())
    looked_up = (doubtful.withColumn("hit", F.explode(F.transform("hits", lambda i: F.get(candidates, i - 1)))).drop("hits")
                 .withColumns({"rule_host": F.col("hit.h"), "rule_path": F.col("hit.p")}).drop("hit")
                 .join(bounded_broadcast(rules.toDF("rule_host", "rule_path", "rule_verdict")),
                       ["rule_host", "rule_path"], "left"))
    found = F.when(F.col("rule_verdict").isNotNull(), F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")))
    decided = (looked_up.groupBy("row", "id", "host", "path").agg(F.max(found).alias("best"))
               .select(*names, F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
    return clear.unionByName(decided)
