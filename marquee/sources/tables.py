"""Named input tables, table sinks and load auditing.

A :class:`TableStore` is where named tables live: a folder of Parquet tables
(one sub-folder per table, the default) or a JDBC database. Three write modes
cover the load jobs:

* ``create`` - create and fill, failing if the table exists;
* ``append`` - append, creating the table if needed;
* ``replace`` - drop earlier content and write all rows once.

Executors write in parallel; nothing passes through the driver. Every write
can be audited with :func:`write_table`, which counts rows as they are written
(an ``Observation`` on the write itself, so no second pass) and times the write.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

MODES = {"create": "errorifexists", "append": "append", "replace": "overwrite"}


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def join_path(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    out = root.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a
    local session without one gets a fresh temporary folder, registered as
    its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's outputs")
    path = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return join_path(root, f"{label}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder, with its lineage cut.

    Spark removes the files once nothing refers to the returned DataFrame any more.
    """
    shared_dir(df.sparkSession)
    conf, clean = df.sparkSession.sparkContext._jsc.sc().conf(), "spark.cleaner.referenceTracking.cleanCheckpoints"
    before = conf.get(clean, "false")
    conf.set(clean, "true")
    try:
        return df.checkpoint(eager=True)
    finally:
        conf.set(clean, before)


def jdbc_compatible(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, since SQL databases lack them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


@dataclass
class TableStore:
    """Where named tables live: a folder of Parquet tables or a JDBC database."""

    root: str | None = None
    fmt: str = "parquet"
    jdbc_url: str | None = None
    jdbc_properties: dict = field(default_factory=dict)
    jdbc_batchsize: int = 10000
    jdbc_partitions: int | None = None

    def location(self, name: str) -> str:
        if self.root is None:
            raise ValueError("a file-based store needs a root folder")
        return join_path(self.root, name)

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        """Write ``df`` as table ``name`` in mode create, append or replace."""
        spark_mode = MODES[mode]
        if self.jdbc_url:
            out = jdbc_compatible(df)
            if self.jdbc_partitions:
                out = out.repartition(self.jdbc_partitions)
            props = dict(self.jdbc_properties, batchsize=str(self.jdbc_batchsize))
            out.write.jdbc(self.jdbc_url, name, mode=spark_mode, properties=props)
        else:
            df.write.format(self.fmt).mode(spark_mode).save(self.location(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.jdbc_url:
            return spark.read.jdbc(self.jdbc_url, name, properties=self.jdbc_properties)
        return spark.read.format(self.fmt).load(self.location(name))


    def replace_whole(self, df: DataFrame, name: str) -> str:
        """Replace table ``name`` by ``df``, which may read it; the old content stays readable until the new is complete.

        The new content is written beside the table and then takes its name. The
        old one is kept as ``<name>-before-<id>``, whose path is returned.
        """
        if self.jdbc_url:
            raise ValueError("only a file-based store replaces a table as a whole")
        spark, mark, place = df.sparkSession, uuid.uuid4().hex, self.location(name)
        new, old = f"{place}-new-{mark}", f"{place}-before-{mark}"
        df.write.format(self.fmt).save(new)
        path = spark._jvm.org.apache.hadoop.fs.Path
        files = path(place).getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.rename(path(place), path(old)):
            raise OSError(f"cannot rename {place}")
        if not files.rename(path(new), path(place)):
            files.rename(path(old), path(place))
            raise OSError(f"cannot rename {new}")
        return old


@dataclass
class LoadReport:
    """Rows written to one table and the wall time of the write."""

    table_name: str
    rows_loaded: int
    elapsed_seconds: float


def write_table(df: DataFrame, store: TableStore, name: str, mode: str) -> LoadReport:
    """Write ``df`` to ``store`` as ``name`` and report rows written and time taken."""
    obs = Observation(f"load_{name}_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    start = time.monotonic()
    store.write(observed, name, mode)
    elapsed = time.monotonic() - start
    return LoadReport(name, int(obs.get["rows"]), max(elapsed, 1e-9))


def reports_frame(spark: SparkSession, reports: list[LoadReport], with_time: bool) -> DataFrame:
    """Load reports as a small DataFrame, one row per written table."""
    if with_time:
        rows = [(r.table_name, r.rows_loaded, float(r.elapsed_seconds)) for r in reports]
        return spark.createDataFrame(rows, "table_name string, rows_loaded long, elapsed_seconds double")
    rows = [(r.table_name, r.rows_loaded) for r in reports]
    return spark.createDataFrame(rows, "table_name string, rows_loaded long")


