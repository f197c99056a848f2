"""Session settings and the shared working folder.

Jobs that write tables, cut lineage or keep streaming progress need a folder
that every executor and the driver can reach. That folder is the one the
cluster names in ``spark.checkpoint.dir``; a local session that has none gets
a fresh temporary folder, which is only acceptable because everything then
runs on one machine.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from
# runtime sizes (turning a small side into a broadcast only once its real size
# is known) and splits skewed join partitions such as the club's busiest boat.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages go to the parser in Arrow batches; bound a batch's size in rows so
    # a run of large pages cannot make one batch huge.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide working folder, from ``spark.checkpoint.dir``.

    On a cluster the setting must be present; a local session without it gets a
    fresh temporary folder and the setting is filled in for the rest of the run.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        current = tempfile.mkdtemp(prefix="keelson-")
        spark.conf.set("spark.checkpoint.dir", current)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "rental", key)``."""
    return "/".join([shared_dir(spark), "keelson", *parts])


# Format tag of what the streaming jobs keep under the shared folder (their
# checkpoints and outputs). A change to what a stream stores must change the
# tag, so that it starts from fresh state instead of resuming a checkpoint
# whose output no longer matches.
STREAM_STATE_FORMAT = "s5"


def stream_path(spark: SparkSession, name: str, key: str) -> str:
    """Working folder of one streaming job over one input."""
    return work_path(spark, "streams", STREAM_STATE_FORMAT, name, key)


def input_state(spark: SparkSession, *tables: str) -> str:
    """A name for the present content of some tables: it changes when files come, go or change.

    Only the file listing is read. What a job keeps from an earlier run is
    reused under this name, and so never outlives its input.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = listing.load(list(tables)).select("path", "modificationTime", "length").collect()
    return hashlib.sha1(repr(sorted(map(tuple, files))).encode("utf-8")).hexdigest()


def input_key(path: str) -> str:
    """A short stable name for an input folder, used to keep outputs apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
