"""Column expressions. All run in the JVM and accept a Column or a column name."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots and backticks literally. A Column is returned unchanged."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")
