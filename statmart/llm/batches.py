"""Helpers shared by the text operators: Arrow batches in, one result row per document out."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from statmart.session import shared_dir

# Texts handed to an operator's function at a time, by total length: bounds the memory of a
# worker whatever the number of rows in an Arrow batch. One longer text is a group of its own.
GROUP_CHARS = 300_000


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under a folder."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def grouped(texts: Sequence[str | None], limit: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``limit`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > limit:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def per_document(
    docs: DataFrame,
    keep: Sequence[str | Column],
    text: str,
    fields: str,
    function: Callable[[list[str | None]], dict[str, object]],
) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, then ``fields`` computed from the text.

    ``function`` takes a list of texts and returns a value list (or array) for each field.
    Only the named columns are read, so other columns of ``docs`` can't clash with the
    results. Nothing is shuffled, and the rows stay where they were read.
    """
    source = docs.select(*keep, F.col(text).cast("string").alias("__text"))
    kept = source.columns[:-1]
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([source.schema[name] for name in kept] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            for start, end in grouped(texts):
                found = function(texts[start:end])
                columns = [batch.column(i).slice(start, end - start) for i in range(len(kept))]
                # Only where needed: Arrow refuses to cast a NULL struct whose fields can't be NULL, even to its own type.
                columns = [c if c.type == arrow.field(i).type else c.cast(arrow.field(i).type) for i, c in enumerate(columns)]
                columns += [pa.array(found[f.name], type=arrow.field(f.name).type) for f in added.fields]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, schema)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` is named so."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def bucket_of(key: str | Column, buckets: int) -> Column:
    """``crc32`` of a key's text modulo ``buckets`` (NULL for a NULL key): a repeatable split of the rows."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % buckets


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)  # registers a folder where the session has none
    return df.checkpoint()
