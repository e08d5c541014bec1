"""Shared plumbing of the job entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, output: str | None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet results table at ``output`` (if given) and return it.

    An existing table at ``output`` is an error unless ``mode`` says otherwise.
    """
    if output:
        df.write.mode(mode).parquet(output)
    return df
