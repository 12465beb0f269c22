"""Expressions for location paths of the form `site.system.unit[.node[.node]]`."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwork.functions import ColumnOrName, as_column
from mendwork.functions.logic import any_true
from mendwork.functions.text import split_non_empty

SITE_LENGTH = 6
SYSTEM_LENGTH = 4


def site_code(path: ColumnOrName) -> Column:
    """Extract the site code, which is the first six characters of the path."""
    return F.substring(path, 1, SITE_LENGTH)


def system_code(path: ColumnOrName) -> Column:
    """Extract the four characters after the first dot, or the first four if there is no dot."""
    return F.substring(path, F.instr(path, ".") + 1, SYSTEM_LENGTH)


def at_sites(path: ColumnOrName, sites: Iterable[str]) -> Column:
    """Check whether the path starts with any of the sites. Supports Parquet predicate pushdown."""
    path = as_column(path)
    return any_true(path.startswith(site) for site in sites)


def path_prefixes(path: ColumnOrName) -> Column:
    """Return every prefix from the site down to the full path. Empty segments are dropped."""
    levels = split_non_empty(path, r"\.")
    return F.transform(
        levels, lambda _, index: F.array_join(F.slice(levels, 1, index + 1), ".")
    )
