"""Carrying a table's other columns through an operator unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rest_of(df: DataFrame, used: Sequence[str], added: Sequence[str] = ()) -> Column:
    """One struct of every column that is neither used by an operator nor replaced by one it adds."""
    taken = {name.lower() for name in (*used, *added)}
    names = [name for name in df.columns if name.lower() not in taken]
    return F.struct(*[F.col(f"`{name}`") for name in names]) if names else F.struct(F.lit(None).cast("int").alias("_none"))


def restore(df: DataFrame, columns: Sequence[str], used: dict[str, str], added: Sequence[str], rest: str = "_rest") -> DataFrame:
    """The columns in their first order, then the added ones.

    ``used`` maps a column's own name to its name inside the operator.
    """
    new = {name.lower() for name in added}
    own = {name.lower(): inner for name, inner in used.items()}
    kept = [name for name in columns if name.lower() not in new]
    return df.select(
        *[F.col(own[n.lower()] if n.lower() in own else f"{rest}.`{n}`").alias(n) for n in kept],
        *[F.col(name) for name in added],
    )
