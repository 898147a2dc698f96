"""Keeping a caller's columns apart from those an operator works with."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with every column that isn't ``needed`` renamed by its place, so that its name can't clash with another.

    ``toDF`` with the names of ``docs`` gives the names back.
    """
    return docs.toDF(*[c if c in needed else f"own {k}" for k, c in enumerate(docs.columns)])
