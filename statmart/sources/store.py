"""Mart tables stored as Parquet with atomic replacement, appended batches and SQL names.

Each write goes to a new folder that no reader knows about yet; readers learn of it from a
commit log (a small Parquet dataset, one folder per commit, so that writers in different
processes never share temporary files). A table is its latest full version and the batches
appended to that version. A write stopped half way leaves only an unreferenced folder behind.
Old versions are kept; the library never deletes stored data.

After a commit the table's SQL name is switched to it: ``mart.dim_entidades`` is a view of the
stored files with the columns' descriptions, replaced in one statement.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.session import shared_dir
from statmart.sources.raw import quoted

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("build_id", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
        # The key of an appended batch; NULL for a full version.
        T.StructField("batch", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Layout:
    """Physical layout of a stored table.

    ``cluster_by`` range-partitions the rows (a hot key is split across tasks, even where
    they all share these columns; it costs a sampling pass), ``hash_by`` hash-partitions them
    instead (for keys known to hold equal shares of the rows), ``sort_by`` orders rows
    inside each file so Parquet min/max statistics skip row groups, ``partition_by``
    writes one folder per value.
    """

    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    hash_by: tuple[str, ...] = ()
    max_records_per_file: int = 5_000_000


def schema_name_for(layer: str | None, default: str = "mart") -> str:
    """Storage schema of a layer: the trimmed layer name, else the default."""
    name = (layer or "").strip()
    return name or default


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as column metadata (kept in the Parquet footer)."""
    cols = []
    for f in df.schema.fields:
        text = comments.get(f.name)
        cols.append(F.col(f.name).alias(f.name, metadata={**f.metadata, "comment": text}) if text else F.col(f.name))
    return df.select(*cols)


class TableStore:
    """Versioned Parquet tables under ``root`` with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_path = f"{self.root}/_commits"
        self._known: list | None = None

    def _commits(self) -> list:
        """Every commit row: read once, then extended by this store's own commits."""
        if self._known is None:
            try:
                # The log's name starts with an underscore, which Spark only reads if named itself.
                self._known = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(self.commit_path).collect()
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._known = []
        return self._known

    def refresh(self) -> None:
        """Forget the commits read so far (to see other writers' commits)."""
        self._known = None

    def current(self) -> dict[str, object]:
        """The latest full commit of every table."""
        latest: dict[str, object] = {}
        for row in self._commits():
            if row.batch is None and (row.table_name not in latest or row.committed_ns > latest[row.table_name].committed_ns):
                latest[row.table_name] = row
        return latest

    def commits(self, name: str) -> list:
        """All commits of a table, old versions included."""
        return [row for row in self._commits() if row.table_name == name]

    def parts(self, name: str) -> list:
        """The commits that make up a table: its latest full version, then the batches added to it."""
        full = self.current().get(name)
        if full is None:
            raise KeyError(f"table {name!r} has never been written under {self.root}")
        added = {r.batch: r for r in self.commits(name) if r.batch is not None and r.version == full.version}
        return [full, *sorted(added.values(), key=lambda r: r.committed_ns)]

    def committed_by(self, build_id: str) -> dict[str, int]:
        """Tables whose latest full version belongs to ``build_id``, with their row counts."""
        return {n: sum(p.row_count for p in self.parts(n)) for n, r in self.current().items() if r.build_id == build_id}

    def write(
        self,
        df: DataFrame,
        name: str,
        build_id: str,
        layer: str | None = None,
        layout: Layout | None = None,
        comments: Mapping[str, str] | None = None,
    ) -> int:
        """Write a new version of ``name`` and switch readers to it; returns its row count."""
        version = f"{build_id}-{uuid.uuid4().hex[:12]}"
        return self._store(df, name, build_id, version, None, schema_name_for(layer), layout, comments)

    def append(self, df: DataFrame, name: str, batch: str, layout: Layout | None = None) -> int:
        """Add a batch of rows to the current version of ``name``, once however often it is called."""
        full, *added = self.parts(name)
        for part in added:
            if part.batch == batch:
                return part.row_count
        schema = T.StructType.fromJson(json.loads(full.table_schema))
        comments = {f.name: f.metadata["comment"] for f in schema.fields if "comment" in f.metadata}
        return self._store(df.select(*schema.names), name, full.build_id, full.version, batch, full.schema_name, layout, comments)

    def _store(self, df, name, build_id, version, batch, schema_name, layout, comments) -> int:
        path = f"{self.root}/{schema_name}/{name}/{version if batch is None else f'{version}-{uuid.uuid4().hex[:12]}'}"
        if comments:
            df = with_comments(df, comments)
        lay = layout or Layout()
        out = df
        if lay.cluster_by:
            # The last range key spreads the rows of a hot key over several files.
            out = out.repartitionByRange(*lay.cluster_by, F.xxhash64(*df.columns))
        elif lay.hash_by:
            out = out.repartition(*lay.hash_by)
        if lay.sort_by:
            out = out.sortWithinPartitions(*lay.sort_by)
        writer = out.write.mode("errorifexists").option("maxRecordsPerFile", lay.max_records_per_file)
        if lay.partition_by:
            writer = writer.partitionBy(*lay.partition_by)
        writer.parquet(path)
        row_count = self.spark.read.schema(df.schema).parquet(path).count()
        row = (name, schema_name, version, path, build_id, row_count, df.schema.json(), time.time_ns(), batch)
        commit = f"{self.commit_path}/{uuid.uuid4().hex}"
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.parquet(commit)
        self._commits()
        if all(known.path != path for known in self._known):
            self._known.append(Row(**dict(zip(COMMIT_SCHEMA.fieldNames(), row, strict=True))))
        return row_count

    def read(self, name: str) -> DataFrame:
        """The table as of its latest commit, read with its stored schema."""
        parts = self.parts(name)
        schema = T.StructType.fromJson(json.loads(parts[0].table_schema))
        return self.spark.read.schema(schema).parquet(*(part.path for part in parts))

    def tables(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in self.current() if names is None or n in names}

    def publish(self, names: Sequence[str] | None = None) -> list[str]:
        """Let SQL read the tables as ``<schema>.<name>``, with their columns' descriptions.

        A name follows every later call, so call it after each commit, and once in a new session
        whose catalogue doesn't outlive it.
        """
        published = []
        for name in names or sorted(self.current()):
            parts = self.parts(name)
            schema = T.StructType.fromJson(json.loads(parts[0].table_schema))
            comment = lambda field: " COMMENT " + sql_text(field.metadata["comment"]) if "comment" in field.metadata else ""
            columns = ", ".join(quoted(f.name) + comment(f) for f in schema.fields)
            values = ", ".join(f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema.fields)
            folder = parts[0].path.rpartition("/")[0]
            versions = [part.path.removeprefix(folder + "/") for part in parts]
            files = f"{folder}/{versions[0] if len(versions) == 1 else '{' + ','.join(versions) + '}'}"
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(parts[0].schema_name)}")
            full_name = f"{quoted(parts[0].schema_name)}.{quoted(name)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {full_name} ({columns}) AS SELECT {values} FROM parquet.{quoted(files)}")
            published.append(f"{parts[0].schema_name}.{name}")
        return published


def sql_text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def warehouse_root(spark: SparkSession, location: str, purpose: str = "marts") -> str:
    """Folder for the tables built from ``location``, inside the cluster's shared folder."""
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/statmart/{purpose}-{tag}"
