"""Session helpers: shared work folders, input spreading and size-checked broadcasts."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

log = logging.getLogger(__name__)

# A side is broadcast only when it has at most this many rows; beyond that the
# join falls back to a shuffle on its keys.
BROADCAST_MAX_ROWS = 200_000


def recommended_conf() -> dict[str, str]:
    """Settings these jobs are written for; pass them to the session builder."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local session, a fresh local folder is
    created and registered, so that checkpoints and job tables have a home.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="filingscan-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/filingscan-runs/{job}-{uuid.uuid4().hex[:12]}"


# Splits for each core below which a table is spread: with fewer, some cores wait long for others.
SPLITS_PER_CORE = 3


def spread(scan: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table scan that arrives in too few splits across the cluster.

    Large inputs already come in many file splits and are left alone; a smaller
    table is redistributed so that heavy per-row work (chunking, hashing) keeps
    all cores busy to the end. One split for each core is too few, as splits
    differ in size and those that start inside a row group are empty. ``scan``
    must be a plain scan with at most filters and column expressions: its splits
    are then known without running anything.
    """
    target = min_partitions or scan.sparkSession.sparkContext.defaultParallelism * SPLITS_PER_CORE
    return scan.repartition(target) if scan.rdd.getNumPartitions() < target else scan


def rows_at(scan: DataFrame, chosen: DataFrame, how: str = "inner", max_rows: int | None = None) -> DataFrame:
    """The rows of a wide table whose ``source_pos`` is in ``chosen``, joined with its columns.

    Few chosen rows are broadcast. Many are first marked in bitmaps, one bit per
    position of the table, which are small enough to broadcast; only rows that pass
    them are shuffled, so the text of other rows never moves.
    """
    side = small_side(chosen, BROADCAST_MAX_ROWS if max_rows is None else max_rows)
    if side is not chosen:
        return spread(scan).join(side, "source_pos", how)
    marks = chosen.groupBy(F.bitmap_bucket_number("source_pos").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("source_pos")).alias("_bits")
    )
    bit = F.bitmap_bit_position("source_pos")
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (
        spread(scan).withColumn("_bucket", F.bitmap_bucket_number("source_pos")).join(F.broadcast(marks), "_bucket")
        .where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("_bucket", "_bits")
    )
    return marked.join(chosen, "source_pos", how)


_CACHED_SIDES: list[DataFrame] = []


def release_small_sides() -> None:
    """Unpersist the sides cached by ``small_side``; long-running loops call it per iteration."""
    while _CACHED_SIDES:
        _CACHED_SIDES.pop().unpersist()


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is bounded. The
    side is cached while it is checked, so the join does not compute it again
    (a lost executor only means recomputing it from its lineage). A side above
    the limit is returned unmarked and the join shuffles instead.
    """
    cached = df.cache()
    n = cached.limit(max_rows + 1).count()
    if n <= max_rows:
        _CACHED_SIDES.append(cached)
        return F.broadcast(cached)
    cached.unpersist()
    log.info("side has over %d rows; joining by shuffle", max_rows)
    return df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail early when ``df`` has no rows."""
    if df.limit(1).count() == 0:
        raise ValueError(f"no rows: {what}")
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Steps that run Python on the workers (pandas UDFs, ``mapInPandas``) need the
    package there. It is zipped once per application and added with
    ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="filingscan-pkg-"), "filingscan.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)
