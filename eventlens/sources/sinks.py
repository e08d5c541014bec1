"""Writing results: a table for batch jobs, a named query for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_results(df: DataFrame, path: str | None = None, fmt: str = "parquet", name: str | None = None,
                  checkpoint: str | None = None, mode: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery | None:
    """Emit a result or a labelled intermediate output.

    A batch DataFrame is written to ``path`` in ``fmt``; an existing path is
    an error unless ``mode`` says otherwise. A streaming DataFrame starts a query named ``name``,
    writing to ``path`` (file formats, which need ``checkpoint``) or to the
    ``console`` sink, and the query is returned.
    """
    if not df.isStreaming:
        if path is None:
            raise ValueError("a batch result needs a path")
        df.write.mode(mode or "errorifexists").format(fmt).save(path)
        return None
    writer = df.writeStream.outputMode(mode or "append").format(fmt)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    if fmt != "console":
        if not (path and checkpoint):
            raise ValueError("a streaming file sink needs a path and a checkpoint folder")
        writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    elif checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
