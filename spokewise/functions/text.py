"""Text grouping under case- and accent-insensitive comparison.

Labels such as category names, product names and states are compared
ignoring case and accents, with leading and trailing spaces significant
(Spark's ``UNICODE_CI_AI`` collation).  Each group of equal spellings is
shown by its smallest spelling in binary order.  The collation is applied
only to the *distinct spellings* of a column, a small set, and the result is
a spelling → label map that facts join on plain strings, so the fact-sized
aggregations stay binary hash aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def spelling_labels(df: DataFrame, column: str) -> DataFrame:
    """Map each distinct non-null spelling of ``column`` to its group label.

    Returns ``spelling, label, group_size``.
    """
    spellings = (
        df.select(F.col(column).alias("spelling")).where(F.col("spelling").isNotNull()).distinct()
    )
    group = Window.partitionBy(F.collate("spelling", CASE_ACCENT_INSENSITIVE))
    return spellings.select(
        "spelling",
        F.min("spelling").over(group).alias("label"),
        F.count("*").over(group).alias("group_size"),
    )


def relabel(df: DataFrame, column: str, labels: DataFrame | None = None, source: DataFrame | None = None) -> DataFrame:
    """Replace ``column`` by its group label; nulls stay null.

    ``labels`` is a map from :func:`spelling_labels`; by default it is built
    from ``source`` (or from ``df`` itself).
    """
    if labels is None:
        labels = spelling_labels(source if source is not None else df, column)
    m = (
        labels.select(F.col("spelling").alias("__spelling"), F.col("label").alias("__label"))
    )
    joined = df.join(m, df[column] == m["__spelling"], "left")
    cols = [F.col("__label").alias(column) if c == column else F.col(c) for c in df.columns]
    return joined.select(*cols)


def concat_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by a space; null if either part is null."""
    f = F.col(first) if isinstance(first, str) else first
    l = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), l)
