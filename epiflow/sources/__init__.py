"""Readers for the raw inputs: landed topics, page snapshots and fetched documents."""
