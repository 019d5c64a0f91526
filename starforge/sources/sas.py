"""Statistical-package binary files read in parallel, one task per file.

Only file paths travel to the tasks (the listing does not read file contents);
each task decodes its file in chunks with ``pandas.read_sas`` and yields Arrow
batches, so no file passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.schemas import RAW_ARRIVALS

Decoder = Callable[[str], Iterator[pd.DataFrame]]


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "xport" if path.lower().endswith((".xpt", ".xport")) else "sas7bdat"


def pandas_sas_chunks(path: str, chunk_rows: int = 100_000, fmt: str | None = None) -> Iterator[pd.DataFrame]:
    """Decode one file in chunks with pandas (``sas7bdat`` or ``xport``).

    Local paths are opened directly; any other file system the cluster uses
    (HDFS, object stores) is opened as a stream through ``pyarrow.fs``.
    """
    fmt = _format_of(path, fmt)
    if path.startswith("file:") or "://" not in path:
        local = path[len("file:"):] if path.startswith("file:") else path
        with pd.read_sas(local, format=fmt, chunksize=chunk_rows, encoding="latin-1") as reader:
            yield from reader
        return
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(inner) as stream:
        with pd.read_sas(stream, format=fmt, chunksize=chunk_rows, encoding="latin-1") as reader:
            yield from reader


def _conform(chunk: pd.DataFrame, schema: StructType) -> pd.DataFrame:
    chunk = chunk.rename(columns={c: str(c).lower() for c in chunk.columns})
    out = pd.DataFrame(index=chunk.index)
    for f in schema.fields:
        col = chunk[f.name] if f.name in chunk.columns else pd.Series([None] * len(chunk))
        if f.dataType.simpleString() == "string":
            # The format has no NULL text: a missing character value is blank.
            col = col.map(lambda v: v.decode("latin-1") if isinstance(v, bytes) else v)
            col = col.map(lambda v: None if v is None or (isinstance(v, str) and v.strip() == "")
                          or (not isinstance(v, str) and pd.isna(v)) else v)
        out[f.name] = col.values
    return out


def read_sas(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    decoder: Decoder | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Read every matching file with lower-cased column names under ``schema``.

    ``path`` may be a file, a folder or a glob. ``decoder`` turns one path into
    pandas chunks; the default decodes with pandas, in the format ``fmt``
    (``sas7bdat`` or ``xport``; by default taken from the file name).
    """
    schema = schema or RAW_ARRIVALS
    decode = decoder or (lambda p: pandas_sas_chunks(p, fmt=fmt))
    files = (spark.read.format("binaryFile").load(path).select("path"))
    n = max(1, files.count())
    by_file = files.repartition(n, "path")

    def decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch["path"]:
                for chunk in decode(p):
                    yield _conform(chunk, schema)

    return by_file.mapInPandas(decode_files, schema=schema).select(
        *[F.col(f.name) for f in schema.fields])
