"""Standalone examples of individual load and view steps, each runnable on a data directory.

They demonstrate the building blocks and help debug unexpected load or report results by showing
how a single step transforms real rows.
"""
