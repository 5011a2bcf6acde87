"""A folder of Parquet tables that a load replaces all together or not at all.

Every write goes to a new folder (``<root>/<table>/<version>``), never over
the files a plan may still be reading, so an upsert can read a table and
write its next state safely.  A load then *publishes* all of its tables at
once by creating the next numbered manifest (``<root>/_manifest/<n>.json``),
which maps each table to its current folders: a replaced table gets one new
folder, an appended table (facts, insert-ignored time rows) keeps its folders
and gains one, so appends never rewrite what is stored.  Creating a file that must not
exist yet is atomic on the Hadoop file systems, so readers see either the
whole load or none of it.  A crash between writing folders and creating the
manifest leaves only unreferenced folders behind.  Two writers publishing at
once cannot both win: the one whose manifest number is already taken fails
instead of replacing the other's tables (it must re-read and retry).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore import schemas


def _stored_schema(spark: SparkSession, folder: str, spec) -> T.StructType:
    """The schema of stored files (their own column types), restricted to the spec's columns."""
    stored = spark.read.parquet(folder).schema
    return T.StructType([stored[f.name] if f.name in stored.fieldNames() else f for f in spec.schema.fields])


class Warehouse:
    """Five warehouse tables under one root folder, published by manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # --- manifest -----------------------------------------------------------
    def _manifest_dir(self):
        return self._Path(f"{self.root}/_manifest")

    def _versions(self) -> list[int]:
        d = self._manifest_dir()
        if not self._fs.exists(d):
            return []
        return sorted(int(s.getPath().getName()[:-5]) for s in self._fs.listStatus(d)
                      if s.getPath().getName().endswith(".json"))

    def manifest(self) -> dict:
        """Current table -> list of folders ({} before the first publish)."""
        return self._state().get("tables", {})

    def meta(self) -> dict:
        """Small facts recorded with the current tables (for example the greatest fact id)."""
        return self._state().get("meta", {})

    def _state(self) -> dict:
        return self._read()[1]

    def _read(self) -> tuple[int, dict]:
        """The newest version and what it holds; version 0 is a warehouse without tables."""
        versions = self._versions()
        if not versions:
            return 0, {}
        stream = self._fs.open(self._Path(f"{self.root}/_manifest/{versions[-1]:08d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return versions[-1], json.loads("\n".join(lines))

    def _commit(self, seen: int, tables: dict, meta: dict) -> None:
        """Make ``tables`` and ``meta`` current, if ``seen`` still is the newest version.

        The manifest is complete before it gets its name, so a stop in between
        leaves nothing that a reader looks at.  A writer that worked from an
        older version fails and changes nothing.
        """
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        draft = self._Path(f"{self.root}/_manifest/.{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps({"tables": tables, "meta": meta}, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        target = self._Path(f"{self.root}/_manifest/{seen + 1:08d}.json")
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        without_overwriting = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(draft, target, without_overwriting)
        except Exception as error:
            self._fs.delete(draft, False)
            raise RuntimeError(f"another writer published version {seen + 1} of {self.root} first") from error

    # --- tables -------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return name in self.manifest()

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table (all of its folders)."""
        folders = self.manifest().get(name)
        if folders is None:
            raise KeyError(f"table {name!r} does not exist")
        spec = schemas.TABLES.get(name)
        if not folders:
            if spec is None:
                raise KeyError(f"table {name!r} has no data and no declared schema")
            return self.spark.createDataFrame([], spec.schema)
        if spec is None:
            return self.spark.read.parquet(*folders)
        df = self.spark.read.schema(_stored_schema(self.spark, folders[0], spec)).parquet(*folders)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def counts(self) -> dict:
        return {name: self.table(name).count() for name in self.manifest()}

    def _write(self, name: str, df: DataFrame) -> str:
        spec = schemas.TABLES.get(name)
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        out = df if spec is None else df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                                                   for f in spec.schema.fields])
        out.write.mode("errorifexists").parquet(folder)
        return folder

    def publish(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
                meta: dict | None = None) -> None:
        """Write every frame to a new folder, then make them current together.

        ``replace`` frames become the whole table; ``append`` frames are added
        to the table's existing rows; ``meta`` values are recorded with them.
        """
        seen, state = self._read()
        current = state.get("tables", {})
        nxt = dict(current)
        known = dict(state.get("meta", {}))
        for name, df in (replace or {}).items():
            nxt[name] = [self._write(name, df)]
            known.pop(f"{name}.parts", None)
        for name, df in (append or {}).items():
            nxt[name] = list(current.get(name, [])) + [self._write(name, df)]
        self._commit(seen, nxt, {**known, **(meta or {})})

    # --- partition-wise replacement ---------------------------------------------------------
    def parts(self, name: str) -> dict:
        """Partition value -> folder of a table written with :meth:`replace_parts`."""
        return dict(self.meta().get(f"{name}.parts", {}))

    def read_parts(self, name: str, values, schema) -> DataFrame:
        """Rows of the given partition values (an empty frame of ``schema`` when none exist)."""
        known = self.parts(name)
        folders = [known[str(v)] for v in values if str(v) in known]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def replace_parts(self, name: str, df: DataFrame, part_col: str, values=(), meta: dict | None = None) -> None:
        """Write ``df`` partitioned by the integer column ``part_col``; its partitions replace
        the stored ones with the same values, all others stay as they are.

        Only the partitions present in ``df`` are written, so an update that
        touches a few hours or buckets costs those, not the whole table.
        Stored partitions of ``values`` that ``df`` has no rows for go too.
        """
        seen, state = self._read()
        meta = {**state.get("meta", {}), **(meta or {})}
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.withColumn("_part", df[part_col].cast("long")).write.mode("errorifexists") \
            .partitionBy("_part").parquet(folder)
        written = {}
        base = self._Path(folder)
        if self._fs.exists(base):
            for status in self._fs.listStatus(base):
                child = status.getPath().getName()
                if status.isDirectory() and child.startswith("_part="):
                    written[child[len("_part="):]] = f"{folder}/{child}"
        gone = set(map(str, values))
        parts = {**{k: v for k, v in meta.get(f"{name}.parts", {}).items() if k not in gone}, **written}
        self._commit(seen, {**state.get("tables", {}), name: sorted(parts.values())}, {**meta, f"{name}.parts": parts})

    def create_tables(self, names=None) -> None:
        """Create the missing tables, empty (an empty table has no folder yet)."""
        seen, state = self._read()
        current = state.get("tables", {})
        missing = [n for n in (names or schemas.TABLES) if n not in current]
        if missing:
            self._commit(seen, {**current, **{n: [] for n in missing}}, state.get("meta", {}))

    def drop_tables(self, names=None) -> None:
        """Drop the given (default: all) tables, the fact table first."""
        seen, state = self._read()
        current = state.get("tables", {})
        order = ["songplays", "users", "songs", "artists", "time"]
        drop = [n for n in order if n in (names or order)]
        meta = {"songplays_max_id": None} if "songplays" in drop else {}
        self._commit(seen, {k: v for k, v in current.items() if k not in drop}, {**state.get("meta", {}), **meta})

    def reset(self) -> None:
        """Drop every table and recreate the five tables empty."""
        self.drop_tables()
        self.create_tables()

    def adopt(self, folders: dict[str, str]) -> None:
        """Make existing Parquet folders the current tables, without copying them.

        They are only ever read: later loads write their results elsewhere.
        """
        seen, state = self._read()
        meta = {"songplays_max_id": None} if "songplays" in folders else {}
        self._commit(seen, {**state.get("tables", {}), **{name: [path] for name, path in folders.items()}},
                     {**state.get("meta", {}), **meta})

    def greatest_fact_id(self) -> int:
        """The greatest ``songplay_id`` stored (0 when none).

        Loads record it when they publish facts, so it is read from the
        manifest; only adopted fact folders are scanned, once.
        """
        known = self.meta().get("songplays_max_id")
        if known is not None:
            return int(known)
        if not self.exists("songplays"):
            return 0
        from pyspark.sql import functions as F
        return int(self.table("songplays").agg(F.max("songplay_id")).first()[0] or 0)
