"""Dated user snapshots stored as CSV folders.

Layout of a store:

    <root>/<name>/part-*.csv    one snapshot, e.g. ``2024-07-31-dev.csv``; every part
                                file has the header line, so appending a run adds files
                                and never rewrites earlier ones
    <root>/<name>               the same as one CSV file, written by other tools; an append
                                turns it into a folder that holds it
    <root>/_staging/<run>/      work area of a sweep or an append, removed by the run that made it
    <root>/_retired/<name>      marker: the snapshot is superseded by its protected copy

Only file names and counts reach the driver; rows are read and written by Spark.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources import fs
from quarry.sources.csv import WRITE_OPTIONS, read_csv, write_csv
from quarry.sources.tables import USER_CELLS

CELL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in USER_CELLS])


class SnapshotError(RuntimeError):
    """A snapshot could not be written; the message says where its earlier rows are."""


def snapshot_name(day: dt.date, protected: bool) -> str:
    return f"{day:%Y-%m-%d}-dev{'_safe' if protected else ''}.csv"


class SnapshotStore:
    """A folder of dated snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def retired(self) -> set[str]:
        return set(fs.list_children(self.spark, f"{self.root}/_retired", dirs=False))

    def names(self) -> list[str]:
        """Snapshot names present and not retired."""
        hidden = self.retired()
        found = [*fs.list_children(self.spark, self.root, dirs=True), *self.single_files()]
        return sorted(n for n in found if not n.startswith(("_", ".")) and n not in hidden)

    def single_files(self) -> set[str]:
        """Names of the snapshots that are one CSV file each."""
        return {n for n in fs.list_children(self.spark, self.root, dirs=False) if n.endswith(".csv")}

    def listing(self) -> DataFrame:
        """The snapshot names as a one-column table ``file_name``."""
        return self.spark.createDataFrame([(n,) for n in self.names()], "file_name string")

    def read(self, names: list[str]) -> DataFrame:
        """Rows of the named snapshots: file_name and the seven cells as text."""
        if not names:
            return self.spark.createDataFrame([], T.StructType(
                [T.StructField("file_name", T.StringType()), *CELL_SCHEMA.fields]))
        single = self.single_files()
        parts = []
        # The name is that of the file or, for part files, of their folder, decoded from the URI.
        for place, chosen in ((-1, [n for n in names if n in single]), (-2, [n for n in names if n not in single])):
            if chosen:
                df = read_csv(self.spark, [self.path(n) for n in chosen], CELL_SCHEMA)
                written = F.element_at(F.split(F.col("_metadata.file_path"), "/"), place)
                name = F.url_decode(F.replace(written, F.lit("+"), F.lit("%2B")))
                parts.append(df.select(name.alias("file_name"), *USER_CELLS))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read_partitioned(self, folder: str, name_col: str) -> DataFrame:
        """Rows written by ``write_many`` into ``folder``, with ``name_col`` restored."""
        schema = T.StructType([*CELL_SCHEMA.fields, T.StructField(name_col, T.StringType())])
        return read_csv(self.spark, folder, schema).select(name_col, *USER_CELLS)

    def read_folder(self, path: str) -> DataFrame:
        """The seven cells of every CSV part file in ``path``."""
        return read_csv(self.spark, path, CELL_SCHEMA)

    def read_files(self, paths: list[str]) -> DataFrame:
        """The seven cells of the given part files."""
        if not paths:
            return self.spark.createDataFrame([], CELL_SCHEMA)
        return read_csv(self.spark, paths, CELL_SCHEMA)

    def files(self, name: str) -> set[str]:
        return {f for f in fs.list_children(self.spark, self.path(name), dirs=False) if f.endswith(".csv")}

    def append(self, rows: DataFrame, name: str) -> list[str]:
        """Adds ``rows`` (the seven cells) to snapshot ``name`` as new part files and
        returns their paths. Earlier runs of that snapshot stay.

        A snapshot that is one CSV file becomes a folder holding that file and the new
        ones. The new files are complete before the old one moves, so a failed write
        leaves it as it was."""
        if name in self.single_files():
            return self._append_beside(rows, name)
        before = self.files(name)
        write_csv(rows.select(*USER_CELLS), self.path(name), USER_CELLS, mode="append")
        return [f"{self.path(name)}/{f}" for f in sorted(self.files(name) - before)]

    def _append_beside(self, rows: DataFrame, name: str) -> list[str]:
        run = self.staging()
        folder = f"{run}/{name}"
        try:
            write_csv(rows.select(*USER_CELLS), folder, USER_CELLS)
        except Exception:
            fs.remove_own(self.spark, run)
            raise
        if not fs.rename(self.spark, self.path(name), f"{folder}/{name}"):
            fs.remove_own(self.spark, run)
            raise SnapshotError(f"{name} could not be moved into a folder; it is as it was")
        if not fs.rename(self.spark, folder, self.path(name)):
            back = fs.rename(self.spark, f"{folder}/{name}", self.path(name))
            raise SnapshotError(f"{name} could not be extended; its earlier rows are in {self.path(name) if back else folder}")
        fs.remove_own(self.spark, run)
        return [f"{self.path(name)}/{f}" for f in sorted(self.files(name) - {name})]

    def write_many(self, rows: DataFrame, name_col: str, folder: str) -> dict[str, str]:
        """Writes rows of several snapshots in one job into ``folder``, one sub-folder per
        value of ``name_col``; returns name -> sub-folder. Rows are gathered by snapshot first,
        large ones in several tasks, so the number of files follows the data."""
        (rows.select(name_col, *USER_CELLS).hint("rebalance", name_col).write.mode("errorifexists").partitionBy(name_col)
         .options(**WRITE_OPTIONS).csv(folder))
        prefix = f"{name_col}="
        return {unquote(d[len(prefix):]): f"{folder}/{d}"
                for d in fs.list_children(self.spark, folder, dirs=True) if d.startswith(prefix)}

    def retire(self, name: str) -> None:
        fs.mkdirs(self.spark, f"{self.root}/_retired")
        fs.touch(self.spark, f"{self.root}/_retired/{name}")

    def staging(self) -> str:
        return f"{self.root}/_staging/{uuid.uuid4().hex}"


def write_snapshot(store: SnapshotStore, rows: DataFrame, day: dt.date, protected: bool) -> DataFrame:
    """Appends the seven-cell ``rows`` to the day's snapshot ('<day>-dev.csv', or
    '<day>-dev_safe.csv' when protected) and returns everything that snapshot now holds.
    Empty input raises before anything is written."""
    if rows.isEmpty():
        raise ValueError("no rows to write; generate them first")
    name = snapshot_name(day, protected)
    store.append(rows, name)
    return store.read([name]).select(*USER_CELLS)
