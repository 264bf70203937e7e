"""Intermediate results written to shared storage and read again.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation, and several later steps can read it without repeating the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.storage import located
from plumage.session import scratch_path

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def passing_tables() -> Iterator[None]:
    """Removes the tables that ``written`` makes inside this block when the block ends, except those to keep."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            system, folder = located(path)
            system.delete_dir(folder)


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` as a new Parquet table under the session's shared checkpoint folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if not keep and _made.get() is not None:
        _made.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
