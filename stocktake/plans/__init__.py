"""Composite jobs: the per-bin report, task plans, schedules and the full run."""
