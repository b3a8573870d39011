"""Layer tables stored as Parquet folders under one root, and catalog tables.

A ``Lake`` names tables by layer and subject (``bronze_sales``,
``gold_daily_sales``). A table's rows lie in parts: folders that are written once
and never changed. The newest file in ``<root>/<name>/_versions`` lists the parts
that make up the table. It appears only when they are complete, so a failed
write leaves the table as it was, and a reader sees one whole version or the next.
The root defaults to a folder below the session's ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaConflictError(ValueError):
    """A column exists on both sides of a write with different types."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir`` and
    then to the session's table warehouse, the other folder a cluster keeps
    on shared storage.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to shared storage before writing layer tables")
    return root.rstrip("/")


@contextmanager
def _unsorted_writes(spark: SparkSession, writers: int = 16) -> Iterator[None]:
    """Let a task write to several folders at once. By default it first sorts all its rows by
    folder, and a task that can't hold them spills. It still sorts those of more than ``writers`` folders."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(writers))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Lake:
    """Path-based Parquet tables under ``root``.

    Writers that replace different parts of one table at the same time do not lose each
    other's parts where the file system refuses to rename onto an existing file, as HDFS does.
    """

    #: The part of a table that is written as a whole.
    WHOLE = "all"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "saleslake") -> "Lake":
        """A new, empty namespace below the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}")

    # --- Versions ---

    def _file(self, path: str):
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(self.spark._jsc.hadoopConfiguration()), file

    def _latest(self, name: str) -> tuple[int, dict | None]:
        """Number and content of the newest version; (0, None) if the table is not stored."""
        fs, folder = self._file(f"{self.root}/{name}/_versions")
        if not fs.exists(folder):
            return 0, None
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, None
        stream = fs.open(self._file(f"{self.root}/{name}/_versions/{number:012d}")[1])
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, name: str, schema: StructType, change: Callable[[dict[str, str]], dict[str, str]], keep_schema: bool = True) -> None:
        """Make ``change`` of the current parts the next version, in one rename."""
        fs, draft = self._file(f"{self.root}/{name}/_versions/draft-{uuid.uuid4().hex}")
        while True:
            number, old = self._latest(name)
            if old and keep_schema:
                known = StructType.fromJson(old["schema"])
                _check_types(known, schema)
                schema = StructType(known.fields + [f for f in schema.fields if f.name not in known.names])
            version = {"schema": schema.jsonValue(), "parts": change(old["parts"] if old else {})}
            stream = fs.create(draft, True)
            stream.write(bytearray(json.dumps(version).encode()))
            stream.close()
            _, target = self._file(f"{self.root}/{name}/_versions/{number + 1:012d}")
            if not fs.exists(target) and fs.rename(draft, target):
                return

    # --- Reading ---

    def parts(self, name: str) -> dict[str, str]:
        """The folder of each part of the table."""
        version = self._latest(name)[1]
        return {k: f"{self.root}/{v}" for k, v in version["parts"].items()} if version else {}

    def exists(self, name: str) -> bool:
        return self._latest(name)[1] is not None

    def schema(self, name: str) -> StructType | None:
        version = self._latest(name)[1]
        return StructType.fromJson(version["schema"]) if version else None

    def read(self, name: str, parts: Iterable[str] | None = None, hidden: str = "") -> DataFrame:
        """The table's rows, or those of some ``parts``; columns that a part lacks are NULL.

        ``hidden`` names and types stored columns that the table does not show.

        The frame keeps reading this version, also after the table is replaced.
        """
        version = self._latest(name)[1]
        if version is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        wanted = version["parts"] if parts is None else set(parts) & set(version["parts"])
        folders = [f"{self.root}/{version['parts'][p]}" for p in sorted(wanted)]
        schema = StructType(StructType.fromJson(version["schema"]).fields + StructType.fromDDL(hidden).fields)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def register_views(self, *names: str) -> None:
        """Expose stored tables to ``spark.sql`` under their own names."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    # --- Writing ---

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace every row of the table with ``df``, which may read the table itself.

        Folders of earlier versions stay until the lake's owner clears them.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        self._publish(name, df.schema, lambda _: {self.WHOLE: folder}, keep_schema=False)

    def _write_by(self, df: DataFrame, folder: str, by: str) -> dict[str, str]:
        """Write ``df`` with a folder for each value of ``by``; these folders by value."""
        df.write.partitionBy(by).parquet(f"{self.root}/{folder}")
        fs, root = self._file(f"{self.root}/{folder}")
        found = [f.getPath().getName() for f in fs.listStatus(root) if f.isDirectory()]
        return {f.split("=", 1)[1]: f"{folder}/{f}" for f in found}

    def overwrite_parts(self, df: DataFrame, name: str, by: str, replaced: Iterable[str] = (), hidden: str = "") -> None:
        """Replace the parts that ``df`` has rows for, one for each value of the column ``by``.

        Parts named in ``replaced`` go even if ``df`` has no rows for them; all others stay
        untouched. The column itself is not stored. All parts change at once. The column
        ``hidden`` is stored but not shown to readers.
        """
        if self.WHOLE in self.parts(name):
            raise ValueError(f"{name} was written as a whole and has no parts to replace")
        with _unsorted_writes(self.spark):
            new, gone = self._write_by(df, f"{name}/{uuid.uuid4().hex}", by), set(replaced)
        self._publish(name, df.drop(by, hidden).schema, lambda old: {k: v for k, v in old.items() if k not in gone} | new)

    def overwrite_views(self, df: DataFrame, by: str, tables: dict[str, tuple[list[str], set[str] | None]]) -> None:
        """Write ``df`` once and replace several tables by views of it.

        ``tables`` gives each table's columns and the values of ``by`` whose rows belong to it
        (None: all). A table keeps the columns it had before, NULL for the new rows.
        """
        for name, (columns, _) in tables.items():
            if self.exists(name):
                _check_types(self.schema(name), df.select(*columns).schema)
        new = self._write_by(df, f"{next(iter(tables))}/{uuid.uuid4().hex}", by)
        for name, (columns, values) in tables.items():
            own = {k: v for k, v in new.items() if values is None or k in values}
            self._publish(name, df.select(*columns).schema, lambda _, own=own: own)

    def write_part(self, df: DataFrame, name: str, part: str, instead_of: Iterable[str] = ()) -> None:
        """Store ``df`` as one part, in the place of the part of that name and of those it stands for."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        gone = set(instead_of)
        self._publish(name, df.schema, lambda old: {k: v for k, v in old.items() if k not in gone} | {part: folder})

    def overwrite_merging_schema(self, df: DataFrame, name: str) -> None:
        """Replace the rows, keeping the table's existing columns.

        The stored columns come first in their old order, then columns only
        ``df`` has, in its order; old-only columns are NULL for the new rows.
        A shared column with different types raises ``SchemaConflictError``
        before anything is written, leaving the table unchanged.
        """
        if self.exists(name):
            _check_types(self.schema(name), df.schema)
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        self._publish(name, df.schema, lambda _: {self.WHOLE: folder})


# --- Catalog tables ---------------------------------------------------------------


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by qualified (``schema.table``) or bare name."""
    return spark.table(name)


def _check_types(old: StructType, new: StructType) -> None:
    types = {f.name: f.dataType.simpleString() for f in new.fields}
    conflicts = [
        f"{f.name}: {f.dataType.simpleString()} vs {types[f.name]}"
        for f in old.fields
        if types.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString()
    ]
    if conflicts:
        raise SchemaConflictError("type conflict on " + ", ".join(conflicts))


def _padded(df: DataFrame, old: StructType) -> DataFrame:
    """``df`` with the stored columns first (NULL where ``df`` lacks them)."""
    _check_types(old, df.schema)
    return df.select(
        *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields],
        *[F.col(c) for c in df.columns if c not in old.names],
    )


def _columns(schema: StructType) -> list[tuple]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def write_table(df: DataFrame, name: str, format: str = "parquet", merge_schema: bool = False) -> None:
    """Create a catalog table or replace all its rows.

    The schema (database) of a qualified name is created when missing. With
    ``merge_schema`` the table keeps its existing columns, NULL for the new
    rows, and gains the new rows' extra columns; a type conflict raises
    before anything is written.

    The rows go to a new folder below the schema's location. The table then moves there in one
    catalog step, so a failed write leaves the old rows, and readers see the old or the new
    ones. Only a write that drops or retypes columns has to enter the table anew, and for that
    moment readers do not find it. Old folders stay until their owner clears them.
    """
    spark = df.sparkSession
    database, table = name.rsplit(".", 1) if "." in name else (spark.catalog.currentDatabase(), name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database}")
    old = spark.table(name).schema if spark.catalog.tableExists(name) else None
    if merge_schema and old is not None:
        df = _padded(df, old)
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    df.write.format(format).save(folder)
    kept = old is not None and _columns(df.schema)[: len(old)] == _columns(old)
    if kept:
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields[len(old) :])
        if added:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        return
    if old is not None:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source=format, schema=df.schema)
