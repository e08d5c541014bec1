"""Comparing Spark results with DuckDB and building small inputs."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.schemas import TABLES

SQL_DIR = Path(__file__).resolve().parent.parent / "eventlens" / "plans"


def check_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "None"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if isinstance(v, float):
        # The last digits of a sum depend on the order in which an engine adds.
        return f"{v:.12g}"
    return str(v)


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].astype(object).map(_norm_value)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect with timestamps as epoch microseconds, so any year compares."""
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c) if t == "date"
            else F.col(c) for c, t in df.dtypes]
    return df.select(cols).toPandas()


def duck_rows(sql: str, views: dict[str, str] | None = None, frames: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (frames or {}).items():
        con.register(name, frame)
    desc = con.execute("DESCRIBE (" + sql + ")").fetchall()
    def shown(name: str, kind: str) -> str:
        if kind.startswith("TIMESTAMP"):
            return f'epoch_us("{name}") AS "{name}"'
        if kind == "DATE":
            return f'CAST("{name}" AS VARCHAR) AS "{name}"'
        return f'"{name}"'
    cols = ", ".join(shown(r[0], r[1]) for r in desc)
    return con.execute(f"SELECT {cols} FROM ({sql})").df()


def table_views(data_dir: Path) -> dict[str, str]:
    return {t: str(data_dir / f"{t}.parquet") for t in TABLES}


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    g, e = normalize(got), normalize(expected)
    if not g.equals(e):
        merged = g.merge(e, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(g)} rows against {len(e)} expected; differing rows:\n{diff.head(20)}")


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """A small feed table with the feed's schema."""
    return spark.createDataFrame(rows, TABLES[table])


def as_pandas(spark: SparkSession, table: str, rows: list[tuple]) -> pd.DataFrame:
    schema = TABLES[table]
    pdf = pd.DataFrame(rows, columns=[f.name for f in schema.fields])
    for f in schema.fields:
        if f.dataType.typeName() in ("long", "integer"):
            pdf[f.name] = pdf[f.name].astype("Int64" if f.dataType.typeName() == "long" else "Int32")
    return pdf
