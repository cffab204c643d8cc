"""Reading raw sources and seeds with declared schemas.

A source is read with its declared schema so that codes stay text and Parquet can prune
columns and push filters. The file's own schema is checked first: a missing required
column fails the load with its name, whichever file lacks it; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.sources.schemas import DETAIL_SCHEMAS, RAW_SCHEMAS, SEED_SCHEMAS


_CHECKED_FILES: set[tuple] = set()


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def source_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of a raw table stored as ``<location>/<name>.<fmt>``."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def _reader(spark: SparkSession, fmt: str, schema: T.StructType | None = None):
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Keep '' as '' so that blank codes are not mistaken for missing ones.
        reader = reader.option("header", True).option("nullValue", "\\N").option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader


def file_identities(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path``, ``length`` and time of change (``modified``) of every file under the paths; contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def content_identity(spark: SparkSession, paths: Sequence[str]) -> str:
    """Text that changes whenever a file under the paths is added, removed or rewritten."""
    each = F.xxhash64("path", "length", "modified")
    row = file_identities(spark, paths).select(each.alias("h")).agg(F.count("h").alias("n"), F.coalesce(F.bit_xor("h"), F.lit(0)).alias("h")).first()
    return f"{row.n}-{row.h % 2**64:016x}"


def check_files(spark: SparkSession, name: str, files: DataFrame) -> None:
    """Fail by name if any Parquet file of a source lacks a required column.

    Spark reads such a column as NULL, and takes a folder's columns from one of its files. ``files`` are
    identities of files, whose footers are read, each once in the life of the process.
    """
    unknown = set(map(tuple, files.collect())) - _CHECKED_FILES
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda file: resolve_schema(spark, name, file[0]), unknown))
    _CHECKED_FILES.update(unknown)


def resolve_schema(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", stored: T.StructType | None = None
) -> T.StructType:
    """Declared schema of a source, checked against what is stored at ``path``."""
    declared = RAW_SCHEMAS.get(name) or SEED_SCHEMAS.get(name) or DETAIL_SCHEMAS.get(name)
    if declared is None:
        raise KeyError(f"unknown source {name!r}")
    if stored is None:
        stored = _reader(spark, fmt).load(path).schema
    present = {f.name for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"source {name!r} is missing required column(s): {', '.join(missing)}")
    return declared


def read_source(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table (``<location>/<name>.<fmt>``) with its declared schema."""
    path = source_path(location, name, fmt)
    found = _reader(spark, fmt).load(path)
    schema = resolve_schema(spark, name, path, fmt, found.schema)
    if fmt != "parquet":
        return _reader(spark, fmt, schema).load(path)
    if len(found.inputFiles()) > 1:
        check_files(spark, name, file_identities(spark, [path]))
    stored = {f.name: f.dataType for f in found.schema.fields}
    if all(stored[f.name] == f.dataType for f in schema.fields):
        return spark.read.schema(schema).parquet(path)
    # Columns stored with another type are cast; a value that doesn't fit fails the query.
    return found.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class UnreadableValueError(ValueError):
    """A seed holds a value that doesn't fit the declared type of its column."""


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a small hand-kept lookup table from CSV (UTF-8, with a header), or nothing of it if it is damaged.

    Columns are found by name, in any order; others are ignored. Text is kept exactly: quoted commas,
    quotes and line breaks, spaces at the ends, leading zeros; a missing text is empty. Flags are ``true``
    or ``false`` in any case. A missing column, or a value of another type, fails the load with the column's name.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "FAILFAST", "inferSchema": False}
    found = spark.read.options(**options, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    names = {name.removeprefix("\ufeff"): name for name in found.columns}
    if missing := [f.name for f in schema.fields if f.name not in names]:
        raise MissingColumnError(f"seed {path!r} is missing required column(s): {', '.join(missing)}")
    text = found.select([F.coalesce(F.col(quoted(names[f.name])), F.lit("")).alias(f.name) for f in schema.fields])

    def value(f: T.StructField) -> Column:
        if isinstance(f.dataType, T.BooleanType):
            return F.when(F.lower(f.name) == "true", True).when(F.lower(f.name) == "false", False)
        return F.col(f.name).try_cast(f.dataType)

    unreadable = text.agg(*[F.count_if(value(f).isNull()).alias(f.name) for f in schema.fields]).first().asDict()
    if wrong := [name for name, count in unreadable.items() if count]:
        raise UnreadableValueError(f"seed {path!r} has unreadable values in column(s): {', '.join(wrong)}")
    return text.select([value(f).alias(f.name) for f in schema.fields])


def quoted(name: str) -> str:
    """An identifier, or a path after ``parquet.``, as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def inline_table(spark: SparkSession, columns: Sequence[tuple[str, T.DataType]], rows: Iterable[tuple]) -> DataFrame:
    """A literal relation, for fixed lookup lists such as state aliases."""
    schema = T.StructType([T.StructField(n, t, True) for n, t in columns])
    return spark.createDataFrame(list(rows), schema)


class RawTables:
    """The raw sources under one location, read lazily and once per name."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, self.location, name, self.fmt)
        return self._tables[name]


def load_report(spark: SparkSession, location: str, names: Sequence[str] | None = None) -> DataFrame:
    """Row and column count of every raw source, read with its declared schema.

    Rows are counted in one distributed pass per table (repeats included); a missing
    required column raises :class:`MissingColumnError` before any data is read.
    """
    raw = RawTables(spark, location)
    parts = []
    for name in names or list(RAW_SCHEMAS):
        df = raw[name]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
