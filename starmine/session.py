"""Session helpers: a shared working folder and a session for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables.

    The folder named by ``spark.checkpoint.dir`` is used as it is. When the setting is
    absent, a folder under ``spark.sql.warehouse.dir`` is taken and registered as the
    checkpoint directory, so that ``DataFrame.checkpoint()`` works as well. On a cluster that
    folder must not be a local one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starmine"
        if root.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, app: str = "starmine", **conf: str) -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


class Materialiser:
    """Writes intermediate tables of one run as Parquet under the shared folder.

    Reading a written table back starts a fresh plan with no lineage, which iterative jobs
    need once per iteration; unlike ``DataFrame.checkpoint()`` it also carries no plan
    metadata of earlier iterations, which made long loops slow down.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self.count = 0

    def __call__(self, df):
        self.count += 1
        path = f"{self.root}/t{self.count:05d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
