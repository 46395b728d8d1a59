"""Session helpers: recommended settings and the shared folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None, app_name: str = "lendwatch") -> SparkSession:
    """Create a session with the settings the jobs expect (UTC clock, AQE, UI off)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; jobs write their tables below it."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        # A folder set with setCheckpointDir gets a per-application subfolder; use the folder itself.
        current = spark.sparkContext.getCheckpointDir()
        value = current.rstrip("/").rsplit("/", 1)[0] if current else None
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; pass an output folder or set it on the session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def output_path(spark: SparkSession, job: str, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """Folder for one job's tables: ``out_dir`` if given, else below the shared folder.

    With ``data_dir`` the folder is keyed by the input folder, so runs over different inputs never
    mix their tables.
    """
    base = out_dir.rstrip("/") if out_dir else shared_dir(spark) + "/lendwatch"
    if data_dir is not None:
        base = f"{base}/{dataset_key(data_dir)}"
    return f"{base}/{job}"


def dataset_key(data_dir: str) -> str:
    """Short stable key of an input folder."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def new_run_id() -> str:
    """A fresh identifier for one run's snapshot partition."""
    return uuid.uuid4().hex[:12]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system so it works on any store."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a manifest or a decision) through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file that readers see whole or not at all; a file that is there already is replaced."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    write_text(spark, draft.toString(), text)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of every file below ``path``: changes whenever the input does."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return ";".join(sorted(parts))
