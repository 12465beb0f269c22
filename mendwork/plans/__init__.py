"""Lazy transformations of the maintenance tables, shared by loads, reports and streams.

Everything here takes and returns DataFrames and performs no storage I/O.
"""
