"""Publishing models: named views, and stored tables kept as versions.

Staging models are published as session views, evaluated on read. Marts are stored as Parquet under
``<root>/<namespace>/<name>``, where ``<root>`` is the session's warehouse folder unless a caller names another
shared location.

A stored table is never overwritten. Each write goes to a folder of its own, and one small commit file,
``<root>/<namespace>/_commits/<number>``, then makes it current. A commit names the current folders of every table in
its namespace, so:

* readers settle on one commit when they start and finish on it, however often tables are published meanwhile;
* a run that stops midway leaves the last whole version current;
* several tables can change together, or not at all (:func:`stage_table`, then :func:`commit_tables`);
* of two writers that commit at once, one is first and the other one commits on top of it;
* a partitioned table can change in some partitions and share the files of all others with its last version.

Earlier versions stay readable (``Snapshot.number``). Nothing here deletes them: expire old folders with the storage's own
tools, keeping those that the latest commits name.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.session import warehouse_root

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PublishConflict(RuntimeError):
    """Another run published a table that this run had read and meant to replace."""


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a session view and return it."""
    df.createOrReplaceTempView(name)
    return df


def table_location(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> str:
    return os.path.join(root or warehouse_root(spark), namespace, name)


# --- versions --------------------------------------------------------------------

@dataclass(frozen=True)
class Snapshot:
    """The tables of one namespace as commit ``number`` left them (0: nothing was published yet)."""

    spark: SparkSession
    folder: str
    number: int
    tables: dict[str, dict]

    def read(self, name: str) -> DataFrame:
        """The rows of a table, under the schema it was published with."""
        if name not in self.tables:
            raise LookupError(f"no table {name} has been published in {self.folder}")
        entry = self.tables[name]
        schema = StructType.fromJson(entry["schema"])
        parts = []
        for part in entry["parts"]:
            rows = self.spark.read.schema(_stored_schema(schema, entry["partition_by"])).parquet(f"{self.folder}/{part['folder']}")
            if part["partitions"] is not None:
                rows = rows.where(_condition(entry["partition_by"], part["partitions"]))
            parts.append(rows.select(*[f"`{c}`" for c in schema.names]))
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], schema)

    def with_tables(self, staged: list[StagedTable]) -> Snapshot:
        """This state as it will be once the staged tables are committed; nobody else sees it."""
        changed = {s.name: _joined(s, self.tables.get(s.name)) for s in staged}
        return Snapshot(self.spark, self.folder, self.number, {**self.tables, **changed})

    def note(self, name: str) -> str | None:
        """What the publisher noted about a table, such as the input it was built from."""
        return self.tables.get(name, {}).get("note")


@dataclass(frozen=True)
class StagedTable:
    """New contents of a table, written but not yet seen by readers."""

    name: str
    rows: DataFrame
    entry: dict
    replaces: tuple[str, ...] | None


def _stored_schema(schema: StructType, partition_by: list[str]) -> StructType:
    """The schema as stored: partition columns move to the end."""
    return StructType([f for f in schema.fields if f.name not in partition_by] + [schema[name] for name in partition_by])


def _text(value: object) -> str:
    return _NO_VALUE if value is None else str(value)


def _condition(partition_by: list[str], values: list[str]) -> str:
    """SQL condition for the rows of some partitions; Spark evaluates it on folder names alone."""
    quoted = ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)
    return f"coalesce(cast(`{partition_by[0]}` AS string), '{_NO_VALUE}') IN ({quoted})" if values else "false"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a whole file at ``path`` unless there is one; tells whether this call created it.

    The text is written beside the target first. A hard link (local disk) or a rename (HDFS) then puts it in place, which
    fails if the name is taken. A store whose rename replaces files needs one writer at a time.
    """
    fs, target = _file_system(spark, path)
    draft = f"{os.path.dirname(path)}/.draft-{uuid.uuid4().hex}"
    if fs.getUri().getScheme() == "file":
        local, draft = target.toUri().getPath(), _file_system(spark, draft)[1].toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(draft, "w", encoding="utf-8") as handle:
            handle.write(text)
        try:
            os.link(draft, local)
        except FileExistsError:
            return False
        finally:
            os.remove(draft)
        return True
    draft_path = _file_system(spark, draft)[1]
    out = fs.create(draft_path, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if fs.exists(target) or not fs.rename(draft_path, target):
        fs.delete(draft_path, False)
        return False
    return True


def open_snapshot(spark: SparkSession, namespace: str, root: str | None = None, number: int | None = None) -> Snapshot:
    """The latest state of a namespace, or the one that commit ``number`` left."""
    return snapshot_at(spark, table_location(spark, namespace, "", root).rstrip("/"), number)


def snapshot_at(spark: SparkSession, folder: str, number: int | None = None) -> Snapshot:
    """As :func:`open_snapshot`, for the namespace stored at ``folder``."""
    log = f"{folder}/_commits"
    if number is None:
        number = max((int(name) for name, _ in list_markers(spark, log) if name.isdigit()), default=0)
    if number == 0:
        return Snapshot(spark, folder, 0, {})
    fs, path = _file_system(spark, f"{log}/{number:012d}")
    stream = fs.open(path)
    try:
        tables = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Snapshot(spark, folder, number, tables)


def stage_table(df: DataFrame, namespace: str, name: str, root: str | None = None, partition_by: list[str] | None = None,
                replaces: Iterable | None = None, note: str | None = None) -> StagedTable:
    """Write new contents of a table without showing them to readers; :func:`commit_tables` does that.

    With ``replaces``, ``df`` holds only these values of the (single) partition column. The rest of the table stays as it is,
    files included. A value without rows empties its partition.
    """
    spark = df.sparkSession
    partition_by = list(partition_by or [])
    folder = table_location(spark, namespace, "", root).rstrip("/")
    place = f"{name}/version-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{folder}/{place}")
    partitions = None
    if len(partition_by) == 1:
        partitions = sorted(unquote(entry.split("=", 1)[1]) for entry, _ in list_markers(spark, f"{folder}/{place}") if "=" in entry)
    entry = {"schema": df.schema.jsonValue(), "partition_by": partition_by, "note": note,
             "parts": [{"folder": place, "partitions": partitions}]}
    rows = Snapshot(spark, folder, 0, {name: entry}).read(name)
    return StagedTable(name, rows, entry, None if replaces is None else tuple(map(_text, replaces)))


def _joined(staged: StagedTable, current: dict | None) -> dict:
    """A staged table's entry, with the partitions that it leaves alone."""
    if staged.replaces is None or current is None:
        return staged.entry
    kept = [{**part, "partitions": [p for p in part["partitions"] if p not in staged.replaces]} for part in current["parts"]]
    return {**staged.entry, "parts": [part for part in [*kept, *staged.entry["parts"]] if part["partitions"]]}


def commit_tables(spark: SparkSession, staged: list[StagedTable], namespace: str, root: str | None = None,
                  based_on: Snapshot | None = None) -> Snapshot:
    """Make staged tables current, all at once, and return the new state of their namespace.

    ``based_on`` is the state that the new contents were computed from. If another run has published one of these tables
    since, :class:`PublishConflict` is raised and nothing changes; compute them again from the new state. Without it,
    the last writer's contents count.
    """
    folder = table_location(spark, namespace, "", root).rstrip("/")
    while True:
        now = snapshot_at(spark, folder)
        moved = [s.name for s in staged if based_on is not None and now.tables.get(s.name) != based_on.tables.get(s.name)]
        if moved:
            raise PublishConflict(f"published by another run meanwhile: {', '.join(moved)}")
        tables = now.with_tables(staged).tables
        if _create_once(spark, f"{folder}/_commits/{now.number + 1:012d}", json.dumps(tables)):
            break
    for table in staged:
        _register(spark, namespace, table.name, folder)
    return Snapshot(spark, folder, now.number + 1, tables)


def _register(spark: SparkSession, namespace: str, name: str, folder: str) -> None:
    """Point the catalog's ``namespace.name`` at the current version, in one step that readers never see half done."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    while True:
        entry = snapshot_at(spark, folder).tables[name]
        fields = StructType.fromJson(entry["schema"]).fields
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" if f.name in entry["partition_by"]
                            else f"`{f.name}`" for f in fields)
        selects = [f"SELECT {columns} FROM parquet.`{folder}/{part['folder']}`"
                   + (f" WHERE {_condition(entry['partition_by'], part['partitions'])}" if part["partitions"] else "")
                   for part in entry["parts"] if part["partitions"] != []]
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        query = " UNION ALL ".join(selects) or f"SELECT {empty} WHERE false"
        known = spark.catalog.tableExists(f"`{namespace}`.`{name}`")  # CREATE OR REPLACE would drop the view first
        spark.sql(f"{'ALTER VIEW' if known else 'CREATE VIEW IF NOT EXISTS'} `{namespace}`.`{name}` AS {query}")
        if snapshot_at(spark, folder).tables[name] == entry:  # else another run published it in between
            return


def publish_table(df: DataFrame, namespace: str, name: str, root: str | None = None,
                  partition_by: list[str] | None = None, note: str | None = None) -> DataFrame:
    """Replace a stored table with ``df`` and return the stored rows.

    The rows are written once, to a version of their own, which then becomes current. The returned DataFrame reads that
    version, so later steps start from stored rows and not from the lineage that built them, also if the table is published again.
    """
    staged = stage_table(df, namespace, name, root, partition_by, note=note)
    commit_tables(df.sparkSession, [staged], namespace, root)
    return staged.rows


def read_published(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> DataFrame:
    """The current version of a stored table."""
    return open_snapshot(spark, namespace, root).read(name)


# --- files -----------------------------------------------------------------------

def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file or folder was last written, in milliseconds."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def touch_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders) at ``path``."""
    fs, hadoop_path = _file_system(spark, path)
    fs.create(hadoop_path, True).close()


def list_markers(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(name, modification time in ms) of the entries of ``folder``; empty when it is missing."""
    fs, hadoop_path = _file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [(status.getPath().getName(), status.getModificationTime()) for status in fs.listStatus(hadoop_path)]
