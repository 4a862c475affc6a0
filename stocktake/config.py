"""Settings, constants and parameter validation shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

DEFAULT_SITE = "WH ASRS 001"
DEFAULT_ZONE = "+09:00"
DEFAULT_GROUP = "AX"
DEFAULT_N_BINS = 700
DEFAULT_N_TASKS = 13
DEFAULT_SEED = 42

# Audit statuses whose audits never count toward a cycle.
IGNORED_STATUSES = ("CANCELLED",)

# The 18 stock movement types that count as touching a container.
STOCK_MOVEMENT_TYPES = (
    "RECEIVE_USABLE", "RECEIVE_DAMAGED", "RECEIVE_EXPIRED", "SHORTAGE",
    "DAMAGE", "UNDAMAGE", "TRANSFER_USABLE", "TRANSFER_DAMAGED",
    "TRANSFER_EXPIRED", "DISPOSE_DAMAGED", "DISPOSE_EXPIRED", "PICK_TRANSFER",
    "PICK_SHORTAGE", "PICK_DAMAGE", "EXPIRE", "UNEXPIRE", "SHIPPING",
    "EXTERNAL_SHIPPING",
)

# Audit statuses of audits still in progress (COMPLETED1 is not one of them).
ONGOING_STATUSES = (
    "RECEIVED", "AUDITING1", "ALLOCATED1", "EXCEPTION1", "AUDITING2",
    "ALLOCATED2", "EXCEPTION2", "COMPLETED2", "AUDITING3", "ALLOCATED3",
    "EXCEPTION3", "COMPLETED3",
)

# Operator-facing CSV headers of the per-bin report, in file order.
REPORT_HEADERS = {
    "bin": "Bin",
    "bin_type": "Type",
    "slot_count": "Slot数",
    "line_count": "商品数",
    "total_pieces": "総Pcs",
    "last_movement_date": "入出庫日",
    "cycle1_date": "Cycle1実施日",
    "cycle1_audit": "Cycle1棚卸し名",
    "cycle2_date": "Cycle2実施日",
    "cycle2_audit": "Cycle2棚卸し名",
}

# CSV headers of the saved bin list.
BIN_LIST_HEADERS = {"bin": "name", "bin_type": "descriptorName", "slot_count": "partitionNumber", "stow_time": "stowDateTime"}

# Operator-facing CSV headers of the next task list.
TASK_HEADERS = {"task_name": "棚卸し作業名", "bin": "Bin"}

# Rows per file the warehouse system accepts for each bulk import kind.
BULK_IMPORT_CAPS = {
    "Items": 2_000_000,
    "Containers": 1_000_000,
    "Inventory": 10_000,
    "Orders": 50_000,
}

# Baseline snapshot files: prefix, local-time stamp, suffix.
BASELINE_PREFIX = "asrs_initial_inventory_"
BASELINE_SUFFIX = ".csv"
STAMP_FORMAT = "yyyyMMdd_HHmmss"

# Largest lookup table (rows) that operators broadcast to every executor.
BROADCAST_ROW_LIMIT = 100_000


@dataclass(frozen=True)
class AuditSettings:
    """Where and when the per-bin report is computed.

    ``campaign_start`` is an aware UTC ``datetime``; ``None`` means that it is
    read from the newest baseline snapshot name.
    """

    site: str = DEFAULT_SITE
    zone: str = DEFAULT_ZONE
    ignored_statuses: tuple[str, ...] = IGNORED_STATUSES
    campaign_start: datetime | None = None


@dataclass(frozen=True)
class PlanSettings:
    """How the next audit tasks are chosen and named."""

    group: str = DEFAULT_GROUP
    n_bins: int = DEFAULT_N_BINS
    n_tasks: int = DEFAULT_N_TASKS
    seed: int = DEFAULT_SEED
    run_at: datetime = field(
        default_factory=lambda: datetime(2026, 7, 1, tzinfo=timezone.utc))
    zone: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        if self.n_bins < 1:
            raise ValueError(f"n_bins must be at least 1, got {self.n_bins}")
        if self.n_tasks < 1:
            raise ValueError(f"n_tasks must be at least 1, got {self.n_tasks}")
        if self.run_at.tzinfo is None:
            raise ValueError("run_at must be an aware datetime")
