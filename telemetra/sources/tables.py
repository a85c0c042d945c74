"""Table layouts on plain Parquet and the writes that make them safe to repeat.

There is no table format underneath, so each table uses a write pattern whose
replay after a failure is harmless:

* append-only tables read as streams: a streaming Parquet sink, or plain
  appends of rows not stored yet (insert-only);
* per-batch appends: each batch owns ``stream=<name>/batch_id=<n>`` and
  overwrites it, so writing the same batch twice leaves one copy
  (:func:`append_once`); many small batches written in one job share folders
  (:func:`append_batches_once`);
* keyed state (positions, the truck dimension): the next state goes to a new
  version folder and readers take the newest complete one
  (:func:`write_version` / :func:`read_current`);
* range-replaced aggregates: the next state of the touched partitions is
  written beside the present one and published at once (:class:`Replacement` /
  :func:`scan_published`), so readers see a table before or after a change.

Rows of landed files that turn out to be bad are withdrawn by naming the files
(:func:`withdraw_files`): every reader leaves them out from then on, and streams
that follow the table see no file rewritten. Old days of a table partitioned by
event date are expired alike (:func:`expire_before`); the storage's own lifecycle
rules may remove their folders, which nobody reads any more.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.operators.joins import broadcast_if_small
from telemetra.sources import fs

VERSION_PREFIX = "v"
SOURCE_FILE = "_source_file"
EVENT_DATE = "event_date"
_WITHDRAWN = T.StructType([T.StructField(SOURCE_FILE, T.StringType())])
_BATCHES_PER_FOLDER = 10_000


def _withdrawn_list(path: str) -> str:
    return f"{path}/_withdrawn"  # Spark doesn't read folders whose names begin with an underscore


def withdrawn_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files whose rows no longer belong to the table."""
    return read_current(spark, _withdrawn_list(path), _WITHDRAWN)


def withdrawn_version(spark: SparkSession, path: str) -> int:
    """How often files have been withdrawn from the table."""
    return current_version(spark, _withdrawn_list(path)) or 0


def withdraw_files(files: DataFrame, path: str) -> bool:
    """Hide the rows of ``files`` (_source_file) from all readers of a table; False when they were hidden before."""
    known = withdrawn_files(files.sparkSession, path)
    new = files.select(SOURCE_FILE).distinct().join(known, SOURCE_FILE, "left_anti").checkpoint()
    if new.isEmpty():
        return False
    write_version(known.union(new), _withdrawn_list(path))
    return True


def _remaining(df: DataFrame, path: str) -> DataFrame:
    """``df``, read from the table at ``path``, without the rows of withdrawn files."""
    spark = df.sparkSession
    if not withdrawn_version(spark, path):
        return df
    return df.join(broadcast_if_small(withdrawn_files(spark, path))[0], SOURCE_FILE, "left_anti")


def expired_before(spark: SparkSession, path: str) -> dt.date | None:
    """The first event date that the table still has; None when no day has expired."""
    return max(map(dt.date.fromisoformat, fs.list_names(spark, f"{path}/_expired")), default=None)


def expire_before(spark: SparkSession, path: str, day: dt.date) -> None:
    """Let the rows of all event dates before ``day`` no longer belong to the table; no later call brings them back."""
    fs.touch(spark, f"{path}/_expired/{day.isoformat()}")


def _unexpired(df: DataFrame, path: str) -> DataFrame:
    first = expired_before(df.sparkSession, path)
    return df if first is None else df.where(F.col(EVENT_DATE) >= F.lit(first))


def scan_table(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None,
               withdrawn: bool = False) -> DataFrame:
    """Current contents of a Parquet table with a declared schema; empty when the table does not exist yet.

    Declaring the schema avoids inference and keeps the plan stable; ``columns``
    projects so that only those columns are read. With ``withdrawn`` the rows of
    withdrawn files are read as well.
    """
    if fs.exists(spark, path):
        df = _unexpired(spark.read.schema(schema).parquet(path), path)
        df = df if withdrawn else _remaining(df, path)
    else:
        df = spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                 batched: bool = False) -> DataFrame:
    """Read an append-only Parquet table incrementally.

    Each consumer keeps its own offsets in its own checkpoint. A single Parquet
    file is streamed through its folder with a name filter; a table that does
    not exist yet is created empty, so a reader may start before its writer.
    A table written with :func:`append_once` (``batched``) is listed
    recursively, its batch folders not read as columns.
    """
    if not fs.exists(spark, path):
        fs.mkdirs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if batched:
        reader = reader.option("recursiveFileLookup", "true")
    if fs.is_file(spark, path):
        folder, name = fs.parent_and_name(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return _remaining(_unexpired(reader.parquet(path), path), path).select(*schema.names)


def append_once(df: DataFrame, table_path: str, stream_name: str, batch_id: int, replace: bool = True) -> int:
    """Append a micro-batch so that replaying the same (stream, batch) adds nothing; return its rows.

    The batch owns one partition folder and overwrites it. With ``replace``
    false, a folder that was written in full is left alone.
    """
    folder = f"{table_path}/stream={stream_name}/batch_id={batch_id}"
    if replace or not fs.exists(df.sparkSession, f"{folder}/_SUCCESS"):
        df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).count()


def scan_batched_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a table written with :func:`append_once`, in the declared columns.

    Batches stored before a column was declared have NULL in it.
    """
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    return _remaining(df, path).select(*schema.names)


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append to a partitioned table in files of a sensible size: rows of one partition meet before the write."""
    df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


class Replacement:
    """The next state of some partitions of a table, which readers see only once it is complete.

    Its files go to new folders, ``<partition>/state=<id>``. Publishing writes one
    small file that lists the folders of the whole table; a job that stops before
    leaves folders that nobody reads. Two jobs that publish at the same time
    don't mix: the second one fails.
    """

    def __init__(self, spark: SparkSession, root: str, partition_cols: list[str]):
        self.spark, self.root, self.columns = spark, root, partition_cols
        self.before = _last_list(spark, root)
        self.state = uuid.uuid4().hex

    def add(self, df: DataFrame) -> None:
        """Write rows of the next state; call it as often as needed."""
        append_partitioned(df.withColumn("state", F.lit(self.state)), f"{self.root}/data", [*self.columns, "state"])

    def _new_folders(self) -> list[str]:
        written = fs.folders_like(self.spark, f"{self.root}/data/{'*/' * len(self.columns)}state={self.state}")
        return ["/".join(path.split("/")[-len(self.columns) - 1:]) for path in written]

    def written(self) -> set[str]:
        """Partitions that rows have been written for so far."""
        return {path.rpartition("/")[0] for path in self._new_folders()}

    def sides(self, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
        """Rows of the partitions written so far: those published before, and the new ones."""
        new = self._new_folders()
        touched = {path.rpartition("/")[0] for path in new}
        stored = [path for path in self.before[1] if path.rpartition("/")[0] in touched]
        return tuple(_scan_folders(self.spark, self.root, schema, folders) for folders in (stored, new))

    def publish(self, partitions: Collection[str]) -> None:
        """Let what was written take the place of ``partitions`` (``column=value/column=value``); those without rows are gone."""
        number, present = self.before
        new = self._new_folders()
        kept = [path for path in present if path.rpartition("/")[0] not in partitions]
        fs.publish_lines(self.spark, f"{self.root}/published/{number + 1:08d}", sorted(kept + new))


def published_states(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all states that a table kept by :class:`Replacement` has had, in order."""
    return sorted(int(name) for name in fs.list_names(spark, f"{root}/published") if name.isdigit())


def _folders(spark: SparkSession, root: str, number: int) -> list[str]:
    return fs.read_lines(spark, f"{root}/published/{number:08d}") if number else []


def _last_list(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """Number and folders of the published state; 0 and none before the first."""
    number = max(published_states(spark, root), default=0)
    return number, _folders(spark, root, number)


def scan_published(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The published state of a table kept by :class:`Replacement`; empty before the first."""
    return _scan_folders(spark, root, schema, _last_list(spark, root)[1])


def replaced_rows(spark: SparkSession, root: str, schema: T.StructType, number: int) -> tuple[DataFrame, DataFrame]:
    """Rows of the partitions that state ``number`` replaced, before and after; no other partition is read."""
    before, after = (_folders(spark, root, n) for n in (number - 1, number))
    return tuple(_scan_folders(spark, root, schema, sorted(set(a) - set(b))) for a, b in ((before, after), (after, before)))


def _scan_folders(spark: SparkSession, root: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    with_state = T.StructType([*schema.fields, T.StructField("state", T.StringType())])
    data = f"{root}/data"
    return spark.read.schema(with_state).option("basePath", data).parquet(*(f"{data}/{f}" for f in folders)).select(*schema.names)


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, root):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            if fs.exists(spark, f"{root}/{name}/_SUCCESS"):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = _versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, schema: T.StructType, number: int | None = None) -> DataFrame:
    """Newest complete version of a versioned table, or the one of that ``number``; empty when it does not exist."""
    v = current_version(spark, root) if number is None else number
    if v is None or not fs.exists(spark, f"{root}/{VERSION_PREFIX}{v:08d}/_SUCCESS"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{VERSION_PREFIX}{v:08d}")


def write_version(df: DataFrame, root: str, number: int | None = None) -> int:
    """Write the next state of a versioned table to a new folder and return its number.

    A job that numbers its states itself, one for each batch, passes ``number``;
    a repeated batch then writes its state again.

    Readers switch to it only once the write has committed (its ``_SUCCESS``
    marker exists), so a failed write leaves the previous state current. The
    input may be read from the current version: nothing is overwritten.
    """
    spark = df.sparkSession
    if number is not None:
        df.write.mode("overwrite").parquet(f"{root}/{VERSION_PREFIX}{number:08d}")
        return number
    versions = [int(n[len(VERSION_PREFIX):]) for n in fs.list_names(spark, root)
                if n.startswith(VERSION_PREFIX) and n[len(VERSION_PREFIX):].isdigit()]
    nxt = (max(versions) + 1) if versions else 1
    df.write.mode("overwrite").parquet(f"{root}/{VERSION_PREFIX}{nxt:08d}")
    return nxt


def append_batches_once(df: DataFrame, table_path: str, stream_name: str, batch_col: str = "batch_id") -> None:
    """:func:`append_once` for many batches in one job; :func:`scan_batches` reads the table.

    Exactly the batches present in ``df`` are replaced, so writing the same
    batches again leaves one copy of each. Many small batches share a folder:
    the number of files grows with the rows, not with the batches.
    """
    spark, group = df.sparkSession, F.floor(F.col("batch_id") / _BATCHES_PER_FOLDER)
    replacement = Replacement(spark, f"{table_path}/stream={stream_name}", ["batches"])
    rows = df.withColumnRenamed(batch_col, "batch_id")
    replacement.add(rows.withColumn("batches", group))
    stored, new = replacement.sides(rows.schema)
    others = stored.join(new.select("batch_id").distinct(), "batch_id", "left_anti")
    replacement.add(others.withColumn("batches", group))
    replacement.publish(replacement.written())


def scan_batches(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Rows of a table written with :func:`append_batches_once`, of all streams, in the declared columns."""
    df = spark.createDataFrame([], schema)
    for name in fs.list_names(spark, table_path):
        if name.startswith("stream="):
            df = df.unionByName(_remaining(scan_published(spark, f"{table_path}/{name}", schema), table_path))
    return df


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it has fewer input splits than cores.

    A table stored as one file with few row groups (or a micro-batch of a few
    files) scans as a handful of tasks, leaving per-row parsing on a few
    cores; a round-robin repartition then pays one cheap shuffle to use them
    all. Input of many files already has a split per core and is returned as is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
