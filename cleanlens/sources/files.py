"""File sources and sinks.

Every reader returns a lazy DataFrame; nothing is collected. Text formats are
read as strings and typed afterwards with ``try_cast`` so junk becomes null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.functions.scalars import INTEGER_TYPES, parse_number

log = logging.getLogger(__name__)

# Text tokens that stand for a missing value in delimited files.
MISSING_TOKENS = ("NA", "N/A", "NaN", "null", "")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_format_of(path: str) -> str | None:
    """'csv', 'tsv' or None (Parquet) judged from the file name."""
    lower = path.lower().rstrip("/")
    if lower.endswith((".tsv", ".tsv.gz", ".txt")):
        return "tsv"
    if lower.endswith((".csv", ".csv.gz")):
        return "csv"
    return None


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",", multiline: bool = True) -> DataFrame:
    """Headed CSV with every column read as a string (no inference pass).

    Quoted fields may hold separators, doubled quotes and line breaks. A file that
    may hold line breaks is read by one task; pass ``multiline=False`` for large
    files without them, which are then split.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .csv(path)
    )


def read_csv_multiline(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Headed CSV whose quoted fields may hold separators, newlines and doubled quotes.

    Give a schema: inference would read the whole file once more, and a
    multi-line file cannot be split across tasks, so a second pass is costly.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def null_tokens(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def type_text_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types; text that does not parse becomes NULL.

    Integer targets parse through double first, so '1.0' gives 1 and '1.9'
    truncates to 1, as a tolerant numeric reader would.
    """
    out = {}
    for name, dtype in types.items():
        c = F.col(name)
        if dtype in (*INTEGER_TYPES, "double", "float"):
            out[name] = parse_number(c, dtype)
        else:
            out[name] = c.try_cast(dtype)
    return df.withColumns(out)


def read_delimited(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    sep: str = ",",
    tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """CSV or TSV read as text; missing-value tokens become NULL, then typed."""
    raw = read_csv_strings(spark, path, sep=sep)
    return clean_text_table(raw, types or {}, tokens)


def clean_text_table(
    raw: DataFrame, types: Mapping[str, str], tokens: Iterable[str] = MISSING_TOKENS
) -> DataFrame:
    """Turn missing tokens in every string column into NULL and type the listed columns."""
    tokens = list(tokens)
    string_cols = {
        f.name: null_tokens(F.col(f.name), tokens)
        for f in raw.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return type_text_columns(raw.withColumns(string_cols), types)


def read_text_or_parquet(
    spark: SparkSession, path: str, sep: str | None = None
) -> DataFrame:
    """A dataset as delivered: headed CSV/TSV by extension, else Parquet."""
    fmt = text_format_of(path)
    if fmt is None:
        return spark.read.parquet(path)
    return read_csv_strings(spark, path, sep=sep or ("\t" if fmt == "tsv" else ","))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset with its own schema."""
    return spark.read.parquet(path)


class MonthlyFiles(NamedTuple):
    """Result of ``read_monthly_files``: the combined rows and the files skipped."""

    frame: DataFrame
    skipped: list[str]


def _list_inputs(spark: SparkSession, folder: str, pattern: str) -> list[tuple[str, bool]]:
    """(path, is_file) for every file or dataset folder matching the pattern."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    glob = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = glob.getFileSystem(conf)
    statuses = fs.globStatus(glob) or []
    found = []
    for s in statuses:
        name = s.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        found.append((str(s.getPath().toString()), bool(s.isFile())))
    return sorted(found)


def read_monthly_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    file_column: str = "source_file",
    zero_filled: Iterable[str] = ("airport_fee",),
) -> MonthlyFiles:
    """Combine monthly Parquet files whose columns drift between files.

    Each match of ``pattern`` is a Parquet file or a folder written as one
    dataset. Inputs are grouped by schema and each group is read with one
    scan. Column names are matched case-blind; when several spellings of one
    name occur across inputs, the spellings are merged and keep their NULLs.
    Only in the columns ``zero_filled`` names does a missing value then become 0
    (there the inputs disagree on which spelling carries the charge).
    Numeric types are widened by ``unionByName``. An input whose footer
    cannot be read is reported in ``skipped`` and left out. The name of the
    file or folder each row came from is kept in ``file_column``, unless the
    file has a column of that name itself.
    """
    groups: dict[tuple[str, bool], list[str]] = {}
    schemas: dict[tuple[str, bool], T.StructType] = {}
    skipped: list[str] = []

    def footer(path: str) -> T.StructType | Exception:
        try:
            return spark.read.parquet(path).schema
        except Exception as exc:  # unreadable footer or not Parquet at all
            return exc

    inputs = _list_inputs(spark, folder, pattern)
    # Footers are small reads; a few at a time keeps many-file folders quick.
    with ThreadPoolExecutor(max_workers=8) as pool:
        found = list(pool.map(footer, [path for path, _ in inputs]))
    for (path, is_file), schema in zip(inputs, found):
        if isinstance(schema, Exception):
            log.warning("skipping unreadable input %s: %s", path, schema)
            skipped.append(path)
            continue
        key = (schema.json(), is_file)
        groups.setdefault(key, []).append(path)
        schemas[key] = schema

    spellings: dict[str, set[str]] = {}
    canonical: dict[str, str] = {}
    for schema in schemas.values():
        for f in schema.fields:
            low = f.name.strip().lower()
            spellings.setdefault(low, set()).add(f.name)
            canonical.setdefault(low, f.name.strip())

    frames = []
    for (_, is_file), paths in groups.items():
        df = spark.read.parquet(*paths)
        # A file's own name, or the name of the dataset folder holding the part file.
        segment = -1 if is_file else -2
        name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), segment)
        columns = [F.col(f"`{f.name}`").alias(canonical[f.name.strip().lower()]) for f in df.schema.fields]
        if file_column.lower() not in (f.name.strip().lower() for f in df.schema.fields):
            columns.append(name.alias(canonical.get(file_column.lower(), file_column)))
        df = df.select(*columns)
        frames.append(df)
    if not frames:
        raise FileNotFoundError(f"no readable input matches {folder}/{pattern}")
    combined = frames[0]
    for other in frames[1:]:
        combined = combined.unionByName(other, allowMissingColumns=True)
    merged = {
        canonical[low]: F.coalesce(F.col(canonical[low]), F.lit(0))
        for low, names in spellings.items()
        if len(names) > 1 and low in zero_filled
    }
    if merged:
        combined = combined.withColumns(merged)
    return MonthlyFiles(combined, skipped)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup table; geometry is carried as text and never parsed."""
    fmt = text_format_of(path)
    if fmt is None:
        return spark.read.parquet(path)
    schema = (
        "OBJECTID bigint, Shape_Leng double, Shape_Area double, zone string, "
        "LocationID bigint, borough string, geometry string"
    )
    return read_csv_multiline(spark, path, schema)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows of ``df`` as Parquet, compressed by zstd, which takes less room than the default."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite ``path`` with headed CSV; values keep their leading and trailing spaces."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns become NULL."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
