"""Session helpers: a local session for tests and tools, and the job work folder.

Jobs that write intermediate tables, rule sets or model packages put them under
the folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
by all executors, so written tables survive the loss of any executor. Only when
the setting is absent (a local run or a test) is a fresh local folder created
and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabforge") -> SparkSession:
    """A local session configured like the cluster jobs expect (ANSI, UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="run-")
    # Register it so DataFrame.checkpoint() writes to the same shared place.
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts if p])


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's outputs under the shared checkpoint folder.

    Spark's own checkpoint subfolders are named by application id; this folder is
    not, so outputs of one job (rules, a model package) can be found by the next.
    """
    root = checkpoint_root(spark)
    base = root
    # getCheckpointDir() returns <dir>/<uuid>; keep outputs next to it, not inside.
    if os.path.basename(root.rstrip("/")).count("-") == 4:
        base = root.rstrip("/").rsplit("/", 1)[0]
    return _join(base, "tabforge", *parts)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application, so that they can import it wherever they run."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "tabforge.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package):
            for f in files:
                if f.endswith(".py"):
                    path = os.path.join(folder, f)
                    z.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def data_tag(data_dir: str) -> str:
    """A short, stable name for an input folder, used to keep outputs of different inputs apart."""
    norm = data_dir.rstrip("/")
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.sha1(norm.encode()).hexdigest()[:8]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    Used for small intermediate tables read several times (per-score counts, say):
    they are computed once, and an executor loss never forces their recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
