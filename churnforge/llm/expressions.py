"""SQL expressions that other operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value worked out once a row wherever the planner moves the whole.

    A plain column that a lambda refers to may be put in its place and then worked out
    for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """The name, lengthened until no column of df has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name
