"""Query plan helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` in a generator to block predicate pushdown; use as a top-level column in `select` or `withColumn`.

    Predicate pushdown inlines a column's expression at every reference in the filter, which would parse a line
    or message several times. Filters on a generator's output are not pushed below it. The value is unchanged.
    """
    return F.explode(F.array(expr))
