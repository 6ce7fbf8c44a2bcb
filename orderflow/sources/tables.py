"""Versioned Parquet tables: create, read, publish, and replace in parts.

Parquet has no MERGE and no atomic replace, and overwriting a path that the
same query reads deletes its input before failing. So every write goes to a new
version folder and readers are pointed at it only after the write succeeded. A
failed write leaves the previous version in place.

Two kinds of tables are published:

* **whole tables**, such as the marts, which every refresh rebuilds. The catalog
  table's location moves to each new version;
* **tables in parts**, such as the events table. Each part holds a range of keys
  in a folder of its own, and a merge writes only the parts its keys fall into.
  The record of the table names the current folder of each part, so all parts
  change at once.

What is published is recorded under the lake's root, so a later session goes on
from it even if its catalog is empty. Notes on unfinished work are kept there too.
"""

from __future__ import annotations

import itertools
import json
import logging
import time
import uuid
from collections import Counter
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("orderflow")

_sequence = itertools.count(1)

#: Folders under a lake's root with the record of each table and with each note.
RECORDS, NOTES = "_published", "_notes"
#: Parts that ids without a number at their end are spread over.
UNNUMBERED_PARTS = 64
#: Folders that a part may consist of before its rows are brought together again.
PIECES = 8


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for the session, so SQL can read it; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df


def key_range(key: str, bits: int) -> Column:
    """Number of the part that a row belongs to by its ``key`` column.

    Ids end in a number that grows with time, and 2**``bits`` neighbouring
    numbers share a part, so the ids of one batch fall into few parts and no part
    grows without bound. Other ids are spread over a few parts below zero.
    """
    number = f"try_cast(regexp_extract({key}, '([0-9]{{1,18}})$', 1) AS bigint)"
    return F.expr(f"coalesce(shiftright({number}, {bits}), -1 - pmod(xxhash64({key}), {UNNUMBERED_PARTS}))")


#: The part of each row, and a quarter of it: a part's rows are dealt to up to four tasks.
DEALT = ("key_range", "_quarter")


def dealt_by_range(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """The rows with the columns ``DEALT``, dealt to tasks by them, so that a merge can write its parts in place."""
    if "_quarter" in rows.columns:
        return rows
    return rows.select("*", key_range(key, bits).alias("key_range"),
                       key_range(key, max(0, bits - 2)).alias("_quarter")).repartition("_quarter")


def _part(piece: str) -> str:
    """The part that a piece belongs to: rows added later lie in pieces named ``part+version``."""
    return piece.split("+")[0]


class Lake:
    """Tables of one lake: a storage root plus a catalog database.

    ``root`` must be storage every executor can reach. The database is created
    on first use; its tables are external Parquet tables under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, part_bits: int = 18):
        self.spark = spark
        self.part_bits = part_bits
        self.root = root.rstrip("/")
        self.database = database or f"orderflow_{uuid.uuid4().hex[:10]}"
        self._made: set[str] = set()
        self._files: dict[str, str] = {}
        self._created: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION '{self.root}/_catalog'")
        self.notes: dict[str, dict] = self._stored_records(NOTES)
        #: The record of each published table: its columns and where its rows lie.
        self.current: dict[str, dict] = {}
        for table, record in self._stored_records(RECORDS).items():
            self._declare(table, record)
            self.current[table] = record

    # Small records in the shared storage ------------------------------------------

    def _storage(self, address: str):
        """The Hadoop file system of an address, and the address as its path."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(address)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _stored_records(self, kind: str) -> dict[str, dict]:
        """The newest complete record of each name that any lake stored under this root."""
        storage, folder = self._storage(f"{self.root}/{kind}")
        found: dict[str, dict] = {}
        if not storage.exists(folder):
            return found
        read = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        for entry in storage.listStatus(folder):
            records = {file.getPath().getName(): file.getPath() for file in storage.listStatus(entry.getPath())}
            complete = [name for name in records if not name.startswith(".")]
            if complete:
                file = storage.open(records[max(complete)])
                try:
                    found[entry.getPath().getName()] = json.loads(read(file, "UTF-8"))
                finally:
                    file.close()
        return found

    def _store_record(self, kind: str, name: str, record: dict) -> None:
        """Write a record beside the earlier ones and rename it, so that it counts at once or not at all."""
        folder, file_name = f"{self.root}/{kind}/{name}", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        storage, unfinished = self._storage(f"{folder}/.{file_name}")
        file = storage.create(unfinished)
        file.write(json.dumps(record).encode())
        file.close()
        if not storage.rename(unfinished, self._storage(f"{folder}/{file_name}")[1]):
            raise OSError(f"could not record {name} in {folder}")
        earlier = self._files.get(folder)
        if earlier:
            storage.delete(self._storage(earlier)[1], False)
        self._files[folder] = f"{folder}/{file_name}"

    def note(self, name: str, content: dict) -> dict:
        """Remember something about unfinished work for later sessions; returns it."""
        self._store_record(NOTES, name, content)
        self.notes[name] = content
        return content

    # Names and reading ----------------------------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        """Fixed location of an append-only table such as bronze."""
        return f"{self.root}/{table}"

    def new_version(self, table: str) -> str:
        """A folder no reader knows yet, for the next version of ``table``."""
        target = f"{self.root}/{table}/v{next(_sequence):05d}-{uuid.uuid4().hex[:8]}"
        self._made.add(target)
        return target

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create(self, table: str, schema: T.StructType, location: str | None = None) -> None:
        """Declare an empty typed table; a rerun is a no-op."""
        if table not in self.current:
            location = location or self.new_version(table)
            storage, folder = self._storage(location)
            if not storage.exists(folder):
                self._made.add(location)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) "
                           f"USING parquet LOCATION '{location}'")
            self._created[table] = location

    def _declare(self, table: str, record: dict) -> None:
        """Point readers to a record: the catalog's table, or a view over the current parts."""
        if "parts" in record:
            as_view(self.read(record), table)
        elif table in self.current or self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{record['location']}'")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        else:
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({record['columns']}) "
                           f"USING parquet LOCATION '{record['location']}'")

    def read(self, record: dict, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table as recorded, or only those of some of its parts."""
        folders = [record["location"]] if "location" in record else [
            folder for piece, folder in record["parts"].items() if parts is None or _part(piece) in parts]
        if not folders:
            return self.spark.createDataFrame([], record["columns"])
        return self.spark.read.schema(record["columns"]).parquet(*folders)

    def table(self, table: str) -> DataFrame:
        record = self.current.get(table, {})
        return self.read(record) if "parts" in record else self.spark.table(self.name(table))

    # Whole tables -------------------------------------------------------------------

    def _publish_record(self, table: str, record: dict) -> None:
        self._declare(table, record)
        self._store_record(RECORDS, table, record)
        self.current[table] = record
        log.info("published %s", table)

    def write_version(self, df: DataFrame, table: str) -> str:
        """Write ``df`` to a new version folder of ``table``; readers do not see it yet."""
        target = self.new_version(table)
        df.write.mode("errorifexists").parquet(target)
        return target

    def point(self, table: str, target: str, schema: T.StructType) -> DataFrame:
        """Point readers of ``table`` to the written version ``target`` and read it."""
        self._publish_record(table, {"location": target, "columns": _ddl(schema)})
        return self.read(self.current[table])

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as a new version of ``table`` and point readers to it.

        The version folder is new, so the write never touches a path that the
        plan reads. Returns the written table, so later steps read the stored
        result instead of recomputing the plan that produced it.
        """
        return self.point(table, self.write_version(df, table), df.schema)

    def publish_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables, writing them as concurrent Spark jobs.

        Small writes leave most of a cluster idle, so independent outputs are
        submitted together; each table is repointed only after all writes
        succeeded, so readers never see half of a rebuild.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {t: pool.submit(self.write_version, df, t) for t, df in tables.items()}
            targets = {t: f.result() for t, f in futures.items()}
        return {t: self.point(t, targets[t], tables[t].schema) for t in tables}

    # Tables in parts ------------------------------------------------------------------

    def parts_of(self, table: str, keys: DataFrame) -> set[str]:
        """The parts of a table that some keys fall into, published yet or not."""
        if set(self.current[table]["parts"]) == {"0"}:
            # Looking for neighbours of the only part would cost more than it saves.
            return {"0"}
        part = key_range(keys.columns[0], self.part_bits)
        return {str(row[0]) for row in keys.select(part).distinct().collect()}

    def crowded_parts(self, table: str) -> set[str]:
        """Parts that consist of many folders by now."""
        pieces = Counter(map(_part, self.current[table]["parts"]))
        return {part for part, count in pieces.items() if count >= PIECES}

    def replace_parts(self, table: str, df: DataFrame, split_by: Column, replaced: Iterable[str] | None = None,
                      inserted: str | None = None, removed: int = 0, in_place: bool = False) -> DataFrame:
        """Write ``df`` as new parts of ``table``, in place of the parts ``replaced``.

        ``replaced`` defaults to all parts. The others keep their files, and gain
        the rows that ``df`` has for them. The table's row count is kept without reading
        it again: where only some parts are replaced, ``inserted`` names a
        boolean column, not stored, that marks rows the table didn't have, and
        ``removed`` is the number of rows that ``df`` leaves out. ``in_place`` says
        that most rows are still in the task that read their part, so they needn't
        be brought together.
        """
        earlier = self.current.get(table, {"parts": {}, "rows": 0})
        target, counts = self.new_version(table), Observation()
        columns = [c for c in df.columns if c not in (inserted, *DEALT)]
        # Rows are counted in the stage that writes them, which counts each task once.
        split = df.withColumn("key_range", split_by)
        (split if in_place else split.hint("rebalance", "key_range")).observe(
            counts, F.expr(f"count_if({inserted or 'true'}) AS rows")).select(
            *columns, "key_range").write.partitionBy("key_range").parquet(target)
        storage, folder = self._storage(target)
        names = [entry.getPath().getName() for entry in storage.listStatus(folder) if entry.isDirectory()]
        written = {name.split("=", 1)[1]: f"{target}/{name}" for name in names}
        self._made = self._made - {target} | set(written.values())
        kept = {} if replaced is None else {
            piece: f for piece, f in earlier["parts"].items() if _part(piece) not in set(replaced)}
        version = target.rsplit("/", 1)[1]
        written = {f"{part}+{version}" if part in kept else part: f for part, f in written.items()}
        self._publish_record(table, {
            "columns": _ddl(df.select(*columns).schema), "parts": {**kept, **written},
            "rows": counts.get.get("rows", 0) + (0 if replaced is None else earlier["rows"] - removed)})
        return self.table(table)

    # Old versions ---------------------------------------------------------------------

    def retire(self) -> None:
        """Delete the versions that this lake wrote and nothing refers to any more.

        Those of earlier runs stay; :meth:`leftovers` lists them.
        """
        for folder in self._made - self._in_use():
            storage, path = self._storage(folder)
            storage.delete(path, True)
            self._made.remove(folder)

    def _in_use(self) -> set[str]:
        """Folders that the published tables and the notes on unfinished work name."""
        records = list(self.current.values()) + [
            value for note in self.notes.values() for value in note.values() if isinstance(value, dict)]
        declared = {folder for table, folder in self._created.items() if self.exists(table)}
        return declared | {folder for record in records
                for folder in [record.get("location"), *record.get("parts", {}).values()] if folder}

    def leftovers(self, table: str) -> list[str]:
        """Folders with rows of a table that no reader is pointed to, also those of earlier runs."""
        storage, root = self._storage(self.path(table))
        if not storage.exists(root):
            return []
        found = []
        for version in storage.listStatus(root):
            folder = f"{self.path(table)}/{version.getPath().getName()}"
            parts = [entry.getPath().getName() for entry in storage.listStatus(version.getPath())]
            split = [f"{folder}/{name}" for name in parts if "=" in name]
            found += split or ([folder] if any(name.endswith(".parquet") for name in parts) else [])
        return sorted(set(found) - self._in_use())
