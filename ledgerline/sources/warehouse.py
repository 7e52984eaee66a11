"""A star-schema warehouse of Parquet tables whose updates become visible all at once.

Plain Parquet has no transactions: overwriting a table that readers use exposes a
half-written table, and a failed load loses the old one.  Here every load writes its tables
into a new folder and then writes a small commit record naming each table's folder.  Readers
take the newest commit record, so they see the previous version until the new one is
complete; a stopped load leaves an unreferenced folder and changes nothing visible.
Tables a load does not rewrite are carried over from the previous version by reference.

Large tables are stored in parts, such as one a month.  A load can replace some parts or add rows to
them, and the files of all others are carried over; readers can ask for the parts that they need.

Versions are numbered.  A load builds on the version that it read and can only become the next
one; if another load was committed in between, the commit is refused and changes nothing.  The
record is moved into place in one step that fails if the number is taken, which needs a file
system with atomic renames, such as HDFS.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas


#: The column that names the parts of a table, and how its dates are written.  Others have one part.
PARTS = {
    "fact_transactions": ("date_id", "yyyy-MM"),
    "quarantine_transactions": ("failed_rule", None),
}

#: Smaller files than by Spark's usual codec; tokens and ids hardly shrink with that one.
COMPRESSION = "zstd"

LOG = "version long, table_name string, part string, path string"


def part_of(name: str) -> Column:
    """The part of table ``name`` that a row belongs to."""
    if name not in PARTS:
        return F.lit("")
    column, pattern = PARTS[name]
    value = F.date_format(column, pattern) if pattern else F.col(column)
    return F.coalesce(value, F.lit("none"))


class CommitConflict(RuntimeError):
    """Another load was committed after this one had read the warehouse; run this one again."""


#: Table -> part -> folders.
Manifest = dict[str, dict[str, list[str]]]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- reading -------------------------------------------------------------------------

    def version(self) -> Snapshot:
        """A fixed view of the newest version, for readers that need consistent tables."""
        try:
            log = self.spark.read.schema(LOG).json(
                f"{self.root}/_commits/*"
            )
            latest = log.agg(F.max("version").alias("v")).first()["v"]
        except AnalysisException:
            latest = None
        if latest is None:
            return Snapshot(self.spark, {})
        manifest: Manifest = {}
        for row in log.where(F.col("version") == latest).orderBy("path").collect():
            manifest.setdefault(row.table_name, {}).setdefault(row.part or "", []).append(row.path)
        return Snapshot(self.spark, manifest, latest)

    def manifest(self) -> Manifest:
        """Table -> part -> folders of the newest committed version; empty if nothing committed."""
        return self.version().paths

    def table(self, name: str) -> DataFrame:
        return self.version().table(name)

    # --- writing -------------------------------------------------------------------------

    def begin(self, base: Snapshot | None = None) -> Staging:
        """Start the version after ``base``, the one that the new tables are made from (the newest
        if not given); nothing is visible until :meth:`Staging.commit`."""
        return Staging(self, base or self.version())


class Snapshot:
    def __init__(self, spark: SparkSession, manifest: Manifest, number: int = 0):
        self.spark = spark
        self.number = number
        self.paths = dict(manifest)

    def has(self, name: str) -> bool:
        return name in self.paths

    def stored(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """All stored columns of a table, of the given parts only if there are any."""
        folders = self.paths[name]
        chosen = [path for part, paths in folders.items() if parts is None or part in parts for path in paths]
        if chosen:
            return self.spark.read.parquet(*chosen)
        return self.spark.read.parquet(next(iter(folders.values()))[0]).limit(0)

    def table(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A table under its declared schema, if it has one."""
        schema = schemas.WAREHOUSE_TABLES.get(name)
        df = self.stored(name, parts)
        return schemas.conform(df, schema) if schema is not None else df

    def query(self, sql: str, args: dict | None = None, parts: dict[str, list[str]] | None = None) -> DataFrame:
        """Run SQL over this version's tables, with parameters bound as values, not text.

        ``parts`` names the parts to read of tables that the query needs no other parts of.
        """
        for name, folders in self.paths.items():
            if MODEL not in folders:
                self.table(name, (parts or {}).get(name)).createOrReplaceTempView(name)
        return self.spark.sql(sql, args=args or {})

    def model(self, name: str) -> str:
        """The folder of a fitted model that was stored with :meth:`Staging.write_model`."""
        return self.paths[name][MODEL][0]


#: The part under which a fitted model is listed; its folder is no table.
MODEL = "model"


class Staging:
    def __init__(self, warehouse: Warehouse, base: Snapshot):
        self.warehouse = warehouse
        self.base = base
        self.folder = f"{warehouse.root}/data/{base.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        self.written: Manifest = {}

    def _store(self, name: str, df: DataFrame) -> dict[str, list[str]]:
        """Write rows under the declared schema of the table; further columns are stored as well."""
        declared = schemas.WAREHOUSE_TABLES.get(name)
        if declared is not None:
            extra = [c for c in df.columns if c not in declared.names]
            typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
            df = df.select(*typed, *extra)
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:6]}"
        if name not in PARTS:
            df.write.parquet(path, compression=COMPRESSION)
            return {"": [path]}
        # Few files a part, and large parts still written by many tasks.
        dealt = df.withColumn("_part", part_of(name)).hint("rebalance", F.col("_part"))
        dealt.write.partitionBy("_part").parquet(path, compression=COMPRESSION)
        schema = T.StructType([*df.schema.fields, T.StructField("_part", T.StringType())])
        found = self.warehouse.spark.read.schema(schema).parquet(path).select("_part").distinct().collect()
        return {row[0]: [f"{path}/_part={row[0]}"] for row in found}

    def _read(self, name: str, folders: dict[str, list[str]], like: DataFrame) -> DataFrame:
        paths = [path for paths in folders.values() for path in paths]
        return self.warehouse.spark.read.parquet(*paths) if paths else like.limit(0)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table; returns its rows as they are stored."""
        folders = self._store(name, df)
        if not folders:  # a table without rows keeps its columns
            path = f"{self.folder}/{name}-empty"
            df.limit(0).write.parquet(path)
            folders = {"": [path]}
        self.written[name] = folders
        return self._read(name, folders, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table, which keeps all its files; returns them as they are stored."""
        if name not in self.written and name not in self.base.paths:
            return self.write(name, df)
        new = self._store(name, df)
        merged = {part: list(paths) for part, paths in self.written.get(name, self.base.paths.get(name, {})).items()}
        for part, paths in new.items():
            merged.setdefault(part, []).extend(paths)
        self.written[name] = merged
        return self._read(name, new, df)

    def replace_parts(self, name: str, df: DataFrame, parts: list[str]) -> DataFrame:
        """Replace some parts of a table by ``df``, whose rows all belong to them."""
        new = self._store(name, df) if parts else {}
        before = self.written.get(name, self.base.paths[name])
        folders = {part: paths for part, paths in before.items() if part not in parts} | new
        if not folders:
            return self.write(name, df)
        self.written[name] = folders
        return self._read(name, new, df)

    def write_model(self, name: str, model) -> None:
        """Store a fitted MLlib model with this version."""
        path = f"{self.folder}/{name}"
        model.write().save(path)
        self.written[name] = {MODEL: [path]}

    def commit(self) -> Snapshot:
        """Make the written tables, plus the base version's other tables, the newest version.

        Raises :class:`CommitConflict` if the base is no longer the newest version.
        """
        number = self.base.number + 1
        manifest = {**self.base.paths, **self.written}
        rows = [(number, name, part, path) for name, folders in sorted(manifest.items()) for part, paths in folders.items() for path in paths]
        spark = self.warehouse.spark
        spark.createDataFrame(rows, LOG).coalesce(1).write.json(f"{self.folder}/_commit")
        _move_to_new(spark, f"{self.folder}/_commit", f"{self.warehouse.root}/_commits/{number:08d}")
        return Snapshot(spark, manifest, number)


def _move_to_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, and fail if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source, target = hadoop.Path(source), hadoop.Path(target)
    target.getFileSystem(conf).mkdirs(target.getParent())
    store = hadoop.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        store.rename(source, target, no_overwrite)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise CommitConflict(f"version {target.getName()} was committed by another load") from error
        raise
