"""Readers: warehouse tables, paged JSON pages, CSV exports, snapshot listings."""
