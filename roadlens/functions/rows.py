"""Row selection on computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated once per row.

    A plain ``filter`` on a column computed by an earlier projection is pushed
    below that projection with the column's expression substituted in, so an
    expensive expression (a JSON parse, the event-time parser) runs again in
    the filter, and once per reference when expressions nest.  Emitting each
    kept row through ``explode`` of a one-element array keeps the decision in
    the projection that already computed it: the optimizer does not push
    predicates below a generator, and ``explode`` is code-generated.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (df.select(F.explode(F.when(condition, F.array(row))).alias("_kept"))
            .select("_kept.*"))
