"""Incremental loads from source to target tables, and target table maintenance."""
