"""Column expressions that use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
