"""Column expressions. All use only built-in Spark functions, and none fails on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column or column name to a Column, as built-in Spark functions do."""
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
