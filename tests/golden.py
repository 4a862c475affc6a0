"""A hand-checked warehouse of twelve containers (all rows made up for the tests).

Site ``WH ASRS 001``, zone ``+09:00``; the newest baseline starts the
campaign at 2024-03-01 00:00 UTC. Names carry odd white space on purpose.
"""

from datetime import date, datetime, timezone

from pyspark.sql import types as T

SITE = "WH ASRS 001"
UTC = timezone.utc


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DESCRIPTORS = [
    (1, "東配 Bin 1x1", False, True, 1, 1), (2, "東配 Bin 2x2", False, True, 2, 2),
    (3, "東配 Bin 4x2", False, True, 4, None), (4, "AX Bin 2x1", False, True, 2, 1),
    (5, "Order Bin", True, True, 1, 1), (6, "Tote", None, True, 1, 1),
]
CONTAINERS = [
    ("B01", "東配 Bin 2x2", SITE), ("B02", "東配 Bin 1x1", SITE), ("B03", "東配 Bin 4x2", SITE),
    ("B04", "東配 Bin 1x1", SITE), ("B05", "東配 Bin 1x1", SITE), ("B06", "東配 Bin 1x1", SITE),
    ("B07", "AX Bin 2x1", SITE), ("B08", "　ORDER bin ", SITE), ("B09", "Tote", SITE),
    ("B10", "ax bin 2x1", SITE), ("B11", None, SITE), ("B12", "東配 Bin 1x1", "WH ASRS 002"),
]
INVENTORY = [
    ("WH ASRS 001", "B01", 5.0), (" WH ASRS 001 ", "B01", 7.0), ("Manual Area", "B01", 100.0),
    ("WH ASRS 001", "B02", None), (None, "B03", 9.0), ("WH ASRS 001", "B07", 2.5),
    ("WH ASRS 001", "B07", 1.4),
]
CONTAINER_TXNS = [
    ("MOVE", SITE, "B01", "2024-01-05 00:00:00"), ("MOVE", SITE, "B01", "2024-02-10 16:00:00"),
    ("MOVE", SITE, "B02", "2024-01-01 00:00:00"), ("MOVE", "WH ASRS 002", "B03", "2024-02-20 00:00:00"),
    ("MOVE", SITE, "B04", "2024-01-02 00:00:00"), ("MOVE", SITE, "B05", "2024-01-03 00:00:00"),
    ("MOVE", SITE, "B07", "2024-01-04 00:00:00"), ("CREATE", SITE, "B07", "2024-02-22 00:00:00"),
]
INVENTORY_TXNS = [
    ("PICK_TRANSFER", "B01", "B08", "2024-02-01 00:00:00"),
    ("RECEIVE_USABLE", None, "B02", "2024-02-10 15:30:00"),
    ("SHIPPING", "B06", None, "2024-01-20 00:00:00"),
    ("OTHER", "B04", None, "2024-02-25 00:00:00"),
]
AUDITS = [
    (1, "A1", "CONTAINER", "COMPLETED", "2024-03-02 00:00:00"),
    (2, "A2", "CONTAINER", "AUDITING1", "2024-03-05 16:00:00"),
    (3, "A3", "CONTAINER", "COMPLETED", "2024-03-09 00:00:00"),
    (4, "A4", "CONTAINER", "CANCELLED", "2024-03-03 00:00:00"),
    (5, "A5", "CONTAINER", "COMPLETED", "2024-02-15 00:00:00"),
    (6, "A6", "ITEM", "COMPLETED", "2024-03-04 00:00:00"),
]
AUDIT_LINES = [
    ("A1", "B04", "2024-03-02T00:00:00Z"), ("A1", "B04", "2024-03-02T00:00:00Z"),
    ("A3", "B05", "2024-03-09 00:00:00"), ("A1", "B05", "2024/03/02 00:00:00"),
    ("A2", "B05", "2024-03-06T01:00:00+09:00"), ("A2", "B06", "2024-03-05T16:00:00.000Z"),
    ("A4", "B01", "2024-03-03T00:00:00Z"), ("A5", "B02", "2024-02-15T00:00:00Z"),
    ("A6", "B03", "2024-03-04T00:00:00Z"),
]
BASELINES = ["asrs_initial_inventory_20240101_090000.csv", "asrs_initial_inventory_20240301_090000.csv",
             "asrs_current_inventory.csv"]
GROUPS = [
    ("AX", [f"AX Bin {s}" for s in ("1x1", "2x1", "2x2", "4x2")], 1),
    ("東配", [f"東配 Bin {s}" for s in ("1x1", "2x1", "2x2", "4x2")], 2),
    ("AX東配", [f"AX東配 Bin {s}" for s in ("1x1", "2x1", "2x2", "4x2")], 2),
]

EXPECTED_REPORT = [
    ("B01", "東配 Bin 2x2", 4, 2, 12, date(2024, 2, 11), None, None, None, None),
    ("B02", "東配 Bin 1x1", 1, 1, 0, date(2024, 2, 11), None, None, None, None),
    ("B03", "東配 Bin 4x2", 4, 0, 0, None, None, None, None, None),
    ("B04", "東配 Bin 1x1", 1, 0, 0, date(2024, 1, 2), date(2024, 3, 2), "A1", None, None),
    ("B05", "東配 Bin 1x1", 1, 0, 0, date(2024, 1, 3), date(2024, 3, 2), "A1", date(2024, 3, 6), "A2"),
    ("B06", "東配 Bin 1x1", 1, 0, 0, date(2024, 1, 20), date(2024, 3, 6), "A2", None, None),
    ("B07", "AX Bin 2x1", 2, 2, 3, date(2024, 1, 4), None, None, None, None),
    ("B10", "ax bin 2x1", 1, 0, 0, None, None, None, None, None),
    ("B11", None, 1, 0, 0, None, None, None, None, None),
]
