"""Column expressions that run in the JVM and support both batch and streaming DataFrames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a `Column`."""
    return F.col(column) if isinstance(column, str) else column


def prevent_pushdown(column: Column) -> Column:
    """Wrap `column` in a generator so that downstream filters reuse its result instead of inlining it.

    Spark pushes predicates below projections, which re-evaluates an expensive parsing or scoring
    expression for every condition. It never pushes a predicate on a generator's output below it.
    """
    return F.explode(F.array(column))
