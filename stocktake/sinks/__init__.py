"""Writers: report and task CSVs, task payload outbox, bulk import files, snapshots."""
