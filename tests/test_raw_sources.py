"""The warehouse system's own files: JSON pages and headed CSV exports, read by the formats they come in."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from stocktake.sources.paged_json import PageError, read_pages, typed_items
from tests import golden
from tests.compare import normalise

UTC = timezone.utc

# Items of every endpoint, made up for the tests, as the golden warehouse has them.
ITEMS = {
    "containers": [{"name": n, "descriptor": d and {"name": d}, "parentName": p} for n, d, p in golden.CONTAINERS],
    "descriptors": [{"id": i, "name": n, "isItemContainable": c, "subDivisionLength": ln, "subDivisionWidth": w}
                    | ({} if u is None else {"isUsableForOrders": u}) for i, n, u, c, ln, w in golden.DESCRIPTORS],
    "container_transactions": [{"id": i, "type": ty, "parentContainer": p, "containerName": b, "insertTime": t + ".000001"}
                               for i, (ty, p, b, t) in enumerate(golden.CONTAINER_TXNS)],
    "inventory_transactions": [{"id": i, "type": ty, "sourceContainerName": s, "destinationContainerName": d, "insertTime": t.replace(" ", "T") + "Z",
                                "unknownField": {"a": [1]}} for i, (ty, s, d, t) in enumerate(golden.INVENTORY_TXNS)],
    "audits": [{"id": i, "name": n, "type": ty, "status": st, "createTime": t} for i, n, ty, st, t in golden.AUDITS],
}


def land(folder, items=ITEMS, size=3):
    """One file for each page; every first page is delivered twice."""
    for endpoint, rows in items.items():
        pages = -(-len(rows) // size)
        for no in range(1, pages + 1):
            page = folder / endpoint / f"page_no={no}"
            page.mkdir(parents=True)
            body = json.dumps({"items": rows[(no - 1) * size:no * size], "pages": pages}, ensure_ascii=False, indent=2)
            for delivery in range(1 + (no == 1)):
                (page / f"{delivery}.json").write_text(body, "utf-8")


def write_exports(folder):
    """Stock and audit exports in two files each, whose columns stand in different orders."""
    (folder / "stock").mkdir()
    lines = [f'"{m or ""}","{b}",{"" if q is None else q}'.replace('""', "") for m, b, q in golden.INVENTORY]
    (folder / "stock/1.csv").write_text("Inventory MHE,Inventory container,Inventory quantity\n" + "\n".join(lines[:3]) + "\n", "utf-8")
    swapped = [",".join(reversed(line.split(","))) for line in lines[3:]]
    (folder / "stock/2.csv").write_text('﻿"Inventory quantity","Inventory container","Inventory MHE"\r\n' + "\r\n".join(swapped), "utf-8")
    (folder / "audits").mkdir()
    for i, order in enumerate(((0, 1, 2), (2, 0, 1))):
        names = ("Audit name", "Audit container name", "Audit insert time")
        rows = [names, *golden.AUDIT_LINES[i::2]]
        (folder / f"audits/{i}.csv").write_text("\n".join(",".join(r[c] for c in order) for r in rows), "utf-8")


@pytest.fixture
def landed(tmp_path):
    write_exports(tmp_path)
    return tmp_path


@pytest.mark.parametrize("endpoint", sorted(ITEMS))
def test_missing_or_changed_page_fails(spark, tmp_path, endpoint):
    land(tmp_path)
    second = tmp_path / endpoint / "page_no=2"
    again = second / "again.json"
    again.write_text((second / "0.json").read_text("utf-8").replace('"pages"', '"more": 1, "pages"'), "utf-8")
    with pytest.raises(PageError, match="different content"):
        typed_items(read_pages(spark, str(tmp_path), endpoint), endpoint)
    again.unlink()
    (second / "0.json").unlink()
    second.rmdir()
    with pytest.raises(PageError):
        typed_items(read_pages(spark, str(tmp_path), endpoint), endpoint)


def test_pages_of_the_table_and_of_files_give_the_same_rows(spark, tmp_path):
    land(tmp_path)
    pages = read_pages(spark, str(tmp_path), "audits")
    # The same responses, kept as rows of a table instead of files.
    kept = spark.createDataFrame(pages.collect(), pages.schema).withColumn("fetched_time", F.lit(datetime(2026, 1, 1, tzinfo=UTC)))
    assert normalise(typed_items(kept, "audits").collect()) == normalise(typed_items(pages, "audits").collect())
