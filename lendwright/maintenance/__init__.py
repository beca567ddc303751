"""Bulk operations on the stored tables: inserts, merges, updates and deletes.

Each operation takes a `Library` and a feed and returns `Changes`. Its `run_*` entry point commits
them to a working copy at `out_dir`, so applying a feed is idempotent. Audit columns such as
`merge_action` are saved alongside the table's own columns.
"""
