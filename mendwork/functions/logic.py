"""Conditions and flags under SQL's three-valued logic."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. A null condition does not match."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        default
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
