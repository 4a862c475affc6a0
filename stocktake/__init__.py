"""Cyclic inventory-audit planning for automated warehouses, on Spark.

Every step is a ``DataFrame -> DataFrame`` operator built from Spark
built-ins: the per-bin report (capacity, contents, last movement, audit
progress), the choice of the longest-idle bins that still need counting and
their split into evenly sized, reproducibly shuffled audit tasks.
"""

from stocktake.config import AuditSettings, PlanSettings

__all__ = ["AuditSettings", "PlanSettings"]
