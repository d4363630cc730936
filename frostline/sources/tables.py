"""Reading the source folder and keeping the stored tables.

A source folder holds one Parquet file (or directory) per table, named
``<table>.parquet``.  It is never written.  The stored tables that a load
changes live in a separate writable folder, the *store*: it starts from the
source folder and adds to it without copying history.

Store layout, per table::

    <store>/<table>/versions/<token>/rows/    a full version of the table
    <store>/<table>/versions/<token>/merged   names of the appends that it stands for
    <store>/<table>/writes/write=<token>/     appended rows, one folder per write

A table is its newest finished version (the source file before there is one) and
every finished append that this version does not stand for.  A folder counts as
finished once it holds ``_SUCCESS``, so a write that stopped part-way is never
seen.  An append that ends while a merge runs is in no list and stays.  Fact
tables are partitioned by date in every folder, so a date filter prunes files
before anything is read.  Nothing is ever deleted.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from frostline.sources import schemas

def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The tables of one read-only source folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def columns(self, name: str) -> list[str]:
        """The columns that the table's own files hold, whatever its declared schema says."""
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet").columns

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self[name]
        raise AttributeError(name)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step."""
    fs, p = _jvm_path(spark, path)
    stream = fs.create(p)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def _token() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh private folder,
    since a machine-local folder is not visible to a cluster's executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="frostline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def by_date(rows: DataFrame) -> DataFrame:
    """Rows dealt for a write by date: a small date goes to one file, a large one to files of the advisory size."""
    return rows.hint("rebalance", "forecast_date").sortWithinPartitions("forecast_date", "location_id")


class TableStore:
    """Stored tables: a read-only source folder plus everything later written to ``root``."""

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = source

    @classmethod
    def fresh(cls, spark: SparkSession, source: str | None = None) -> TableStore:
        """A new, empty store inside the session's shared work folder."""
        return cls(spark, f"{shared_work_dir(spark)}/store-{_token()}", source)

    # -- reading ---------------------------------------------------------
    def _finished(self, folder: str) -> bool:
        return path_exists(self.spark, f"{folder}/_SUCCESS")

    def version(self, name: str) -> str | None:
        """The newest finished full version of a table, or None while the source is its base."""
        versions = list_dirs(self.spark, f"{self.root}/{name}/versions")
        return next((v for v in reversed(versions) if self._finished(f"{self.root}/{name}/versions/{v}/rows")), None)

    def replaced(self, name: str) -> bool:
        """Whether a full version of the table has been written and finished."""
        return self.version(name) is not None

    def _merged(self, name: str, version: str | None) -> list[str]:
        return read_text(self.spark, f"{self.root}/{name}/versions/{version}/merged").split() if version else []

    def parts(self, name: str) -> list[str]:
        """What the table consists of now: ``source`` or a version, then each finished append beside it."""
        version = self.version(name)
        base = [f"versions/{version}"] if version else []
        if not version and self.source and path_exists(self.spark, f"{self.source}/{name}.parquet"):
            base = ["source"]
        writes = set(list_dirs(self.spark, f"{self.root}/{name}/writes")) - set(self._merged(name, version))
        return base + [f"writes/{w}" for w in sorted(writes) if self._finished(f"{self.root}/{name}/writes/{w}")]

    def _schema(self, name: str, schema: T.StructType | None) -> T.StructType:
        if schema is not None:
            return schema
        if name in schemas.SEED_KEYS:
            return schemas.without(schemas.TABLES[name], "line_no")
        return schemas.TABLES[name]

    def read(self, name: str, schema: T.StructType | None = None, parts: list[str] | None = None) -> DataFrame:
        """The current rows of a stored table, or of some of its parts (empty with its schema when there are none)."""
        schema = self._schema(name, schema)
        parts = self.parts(name) if parts is None else parts
        home = f"{self.root}/{name}"
        found = []
        if "source" in parts:
            found.append(read_table(self.spark, self.source, name, schemas.TABLES.get(name, schema)))
        found += [self.spark.read.schema(schema).parquet(f"{home}/{p}/rows") for p in parts if p.startswith("versions/")]
        if writes := [f"{home}/{p}" for p in parts if p.startswith("writes/")]:
            found.append(self.spark.read.schema(schema).option("basePath", f"{home}/writes").parquet(*writes))
        if not found:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, [df.select(*schema.fieldNames()) for df in found])

    # -- writing ---------------------------------------------------------
    def _write(self, name: str, rows: DataFrame, target: str) -> None:
        writer = rows.write.mode("errorifexists")
        if name in schemas.BY_DATE:
            writer = writer.partitionBy("forecast_date")
        writer.parquet(target)

    def append(self, name: str, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows in one write, whose folder name starts with ``label``, and return exactly those rows, read back."""
        write = f"writes/write={label}{_token()}"
        self._write(name, rows, f"{self.root}/{name}/{write}")
        return self.read(name, rows.schema, [write])

    def replace(self, name: str, rows: DataFrame, parts: list[str] | None = None) -> DataFrame:
        """Write a full new version of a table, in place of ``parts`` (all it has now); it becomes current once complete."""
        parts = self.parts(name) if parts is None else parts
        merged = self._merged(name, self.version(name)) + [p.removeprefix("writes/") for p in parts if p.startswith("writes/")]
        version = f"versions/{_token()}"
        write_text(self.spark, f"{self.root}/{name}/{version}/merged", "\n".join(merged))
        self._write(name, rows, f"{self.root}/{name}/{version}/rows")
        return self.read(name, rows.schema, [version])

    def merge(self, name: str) -> DataFrame:
        """Join a fact table's appends and its last version into one new version, with few files per date.

        Readers keep the old parts until the new version is complete, and find the
        same rows before and after.  Rows appended meanwhile stay beside it.  Without
        anything to join, the current version is left as it is.
        """
        parts = self.parts(name)
        if len(parts) == 1 and parts[0].startswith("versions/"):
            return self.read(name, parts=parts)
        return self.replace(name, by_date(self.read(name, parts=parts)), parts)

    def write_snapshot(self, name: str, rows: DataFrame, fmt: str = "csv") -> str:
        """Write a snapshot folder, replacing the previous snapshot of that name."""
        target = f"{self.root}/snapshots/{name}"
        writer = rows.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", "true").csv(target)
        else:
            writer.format(fmt).save(target)
        return target
