"""Column expressions, all composed of Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Treat a string as a column name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value
