"""Batch files of the fact: headed CSV, SAS7BDAT and mixed folders.

Each batch file is one ``source_file``.  Spark lists the files (hidden names
starting with '.' or '_' are skipped by its file index) and reads every file
of one format in a single scan; the batch name comes from the scan's
``_metadata.file_name`` column, so no per-file loop runs on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starloom.model import StarSchema
from starloom.operators.projection import project_typed, union_batches
from starloom.sources.csv_records import read_csv
from starloom.sources.files import first_line, is_folder

BATCH = "source_file"

# Raw layout of a monthly admission-record file: (column, numeric?).
RAW_ARRIVAL_COLUMNS = (
    ("cicid", True),
    ("i94yr", True),
    ("i94mon", True),
    ("i94cit", True),
    ("i94res", True),
    ("i94port", False),
    ("arrdate", True),
    ("i94mode", True),
    ("i94addr", False),
    ("depdate", True),
    ("i94bir", True),
    ("i94visa", True),
    ("count", True),
    ("dtadfile", False),
    ("visapost", False),
    ("occup", False),
    ("entdepa", False),
    ("entdepd", False),
    ("entdepu", False),
    ("matflag", False),
    ("biryear", True),
    ("dtaddto", False),
    ("gender", False),
    ("insnum", False),
    ("airline", False),
    ("admnum", True),
    ("fltno", False),
    ("visatype", False),
)


def raw_arrival_schema(with_batch: bool = True) -> StructType:
    """Schema of decoded SAS records: numbers as doubles, text as strings."""
    fields = [StructField(n, DoubleType() if num else StringType()) for n, num in RAW_ARRIVAL_COLUMNS]
    if with_batch:
        fields.append(StructField(BATCH, StringType()))
    return StructType(fields)


def csv_header(spark: SparkSession, path: str, encoding: str = "utf-8") -> tuple[str, ...]:
    """Column names on the first line of a headed CSV file.

    Only the first line is read; names are split on commas as written,
    surrounding quotes removed.
    """
    import csv
    import io

    line = first_line(spark, path).decode(encoding)
    return tuple(next(csv.reader(io.StringIO(line)), []))


def group_by_header(
    spark: SparkSession, paths: Sequence[str], max_workers: int = 16
) -> dict[tuple[str, ...], list[str]]:
    """Paths grouped by their header line, headers read concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(paths)))) as pool:
        headers = list(pool.map(lambda p: csv_header(spark, p), paths))
    groups: dict[tuple[str, ...], list[str]] = {}
    for p, h in zip(paths, headers):
        groups.setdefault(h, []).append(p)
    return groups


def scan_fact_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headed CSV batch files as strings, plus ``source_file`` = file name.

    Columns bind by header name: files are grouped by their header line and
    each group is read in one scan, then the groups are stacked by name.  No
    type is inferred; empty fields read as NULL, all others exactly as written,
    with their blanks, quotes and line breaks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = [read_csv(spark, group, header, BATCH) for header, group in group_by_header(spark, paths).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def strip_suffix(name: F.Column, suffix: str) -> F.Column:
    """``name`` without a trailing ``suffix``."""
    import re

    return F.regexp_replace(name, re.escape(suffix) + "$", "")


def scan_fact_parquet(spark: SparkSession, paths: str | Sequence[str], suffix: str = ".parquet") -> DataFrame:
    """Batches converted to Parquet, named after the original file plus ``suffix``.

    ``source_file`` is the stored file name with ``suffix`` removed, so a
    converted ``x.sas7bdat.parquet`` keeps the batch name ``x.sas7bdat``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    name = F.col("_metadata.file_name")
    cols = [c for c in df.columns if c != BATCH]
    return df.select(*cols, strip_suffix(name, suffix).alias(BATCH))


# --- SAS7BDAT -----------------------------------------------------------------

def _open_input(path: str):
    """Open a Hadoop-style URI for reading from an executor."""
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def pandas_sas_chunks(path: str, chunk_rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Decode one SAS7BDAT file in chunks with pandas.

    pandas turns date-formatted columns into timestamps; they are turned
    back into day numbers so every numeric column stays a double.
    """
    epoch = pd.Timestamp("1960-01-01")
    with _open_input(path) as f:
        reader = pd.read_sas(f, format="sas7bdat", chunksize=chunk_rows, encoding="latin-1")
        for chunk in reader:
            for c in chunk.columns:
                if pd.api.types.is_datetime64_any_dtype(chunk[c]):
                    chunk[c] = (chunk[c] - epoch).dt.days.astype("float64")
            yield chunk


def parquet_chunks(path: str) -> Iterator[pd.DataFrame]:
    """Decode one Parquet file, one record batch at a time."""
    import pyarrow.parquet as pq

    with _open_input(path) as f:
        for rb in pq.ParquetFile(f).iter_batches():
            yield rb.to_pandas()


def decode_files(
    schema: StructType, decoder: Callable[[str], Iterator[pd.DataFrame]]
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """mapInPandas body: each input row names one file; emit its records."""
    names = [f.name for f in schema.fields if f.name != BATCH]
    numeric = {f.name for f in schema.fields if isinstance(f.dataType, DoubleType)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                file_name = path.rstrip("/").rsplit("/", 1)[-1]
                for chunk in decoder(path):
                    out = pd.DataFrame(index=chunk.index)
                    for n in names:
                        col = chunk[n] if n in chunk.columns else pd.Series(None, index=chunk.index, dtype="object")
                        if n in numeric:
                            out[n] = pd.to_numeric(col, errors="coerce").astype("float64")
                        else:
                            s = col.astype("object")
                            s = s.map(lambda v: v.decode("latin-1") if isinstance(v, bytes) else v)
                            out[n] = s.where(s.notna(), None)
                    out[BATCH] = file_name
                    yield out.reset_index(drop=True)

    return run


def _ship_decoders_by_value() -> None:
    """Pickle this module's decoders by value, so tasks need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_fact_sas(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    decoder: Callable[[str], Iterator[pd.DataFrame]] = pandas_sas_chunks,
) -> DataFrame:
    """Decode SAS7BDAT files into records, one file per task.

    Folders are listed by Spark and every file gets a task of its own, which streams its file in chunks
    through ``decoder`` and yields Arrow batches, so no file passes through
    the driver and memory per task is one chunk.  Numbers arrive as doubles.
    """
    schema = schema or raw_arrival_schema()
    paths = [paths] if isinstance(paths, str) else list(paths)
    _ship_decoders_by_value()
    files = [f for p in paths for f in (list_batch_files(spark, p) if is_folder(spark, p) else [p])]
    # A range has one row per partition, so each task gets exactly one file.
    names = F.array(*(F.lit(f) for f in files))
    spread = spark.range(0, len(files), 1, len(files)).select(F.get(names, F.col("id")).alias("path"))
    return spread.mapInPandas(decode_files(schema, decoder), schema)


# --- mixed folders ------------------------------------------------------------

READERS = {".csv": "csv", ".parquet": "parquet", ".sas7bdat": "sas"}


def list_batch_files(spark: SparkSession, folder: str) -> list[str]:
    """Visible files of a batch folder, listed by Spark's file index.

    Only paths come back to the driver (file contents are never read here).
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return sorted(r["path"] for r in listing.select("path").collect())


def group_by_reader(paths: Iterable[str]) -> dict[str, list[str]]:
    """Paths grouped by reader; a visible file of unknown type is an error."""
    groups: dict[str, list[str]] = {}
    for p in paths:
        name = p.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(".") or name.startswith("_"):
            continue
        reader = next((r for ext, r in READERS.items() if name.endswith(ext)), None)
        if reader is None:
            raise ValueError(f"unknown batch file type: {name}")
        groups.setdefault(reader, []).append(p)
    return groups


def require_columns(found: Iterable[str], paths: Sequence[str], schema: StarSchema) -> None:
    """An error naming the files if they lack a column that the load needs."""
    missing = set(schema.typed_names) - {schema.batch_column} - set(found)
    if missing:
        raise ValueError(f"{', '.join(paths)}: missing columns {', '.join(sorted(missing))}")


def scan_fact_batches(
    spark: SparkSession,
    folder: str,
    schema: StarSchema,
    sas_decoder: Callable[[str], Iterator[pd.DataFrame]] = pandas_sas_chunks,
) -> DataFrame:
    """Typed union of every batch file in a folder, one scan per file format."""
    groups = group_by_reader(list_batch_files(spark, folder))
    frames = []
    for header, paths in group_by_header(spark, groups.get("csv", [])).items():
        require_columns(header, paths, schema)
        frames.append(project_typed(read_csv(spark, paths, header, BATCH), schema))
    if "parquet" in groups:
        with ThreadPoolExecutor(16) as pool:  # reads footers only
            columns = pool.map(lambda p: spark.read.parquet(p).columns, groups["parquet"])
            for path, found in zip(groups["parquet"], columns, strict=True):
                require_columns(found, [path], schema)
        frames.append(project_typed(scan_fact_parquet(spark, groups["parquet"]), schema))
    if "sas" in groups:
        frames.append(project_typed(scan_fact_sas(spark, groups["sas"], decoder=sas_decoder), schema))
    return union_batches(frames)
