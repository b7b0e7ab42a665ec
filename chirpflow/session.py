"""Session settings and shared-folder helpers."""

from __future__ import annotations

import contextlib
import contextvars
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins and coalesces small shuffle
# partitions at run time; skew-join handling splits the partitions of hot keys (the viral
# tweet and its author).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "chirpflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs stage intermediate tables and cut lineage there, so the folder must be visible to
    every executor. Only a local-mode session without the setting gets a private folder,
    made here and registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="chirpflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


_SCOPE: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("staging",
                                                                           default=None)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the shared folder, unique to this call.

    Inside :func:`staging_scope` the folder is recorded and removed when the scope ends.
    """
    path = os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")
    made = _SCOPE.get()
    if made is not None:
        made.append(path)
    return path


@contextlib.contextmanager
def staging_scope(spark: SparkSession):
    """Remove, on exit, every folder that :func:`fresh_dir` handed out inside the scope.

    For whole jobs whose staged tables are not needed once their outputs are written.
    """
    made: list[str] = []
    token = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        from chirpflow.sinks.fs import path_exists, remove_tree
        for path in made:
            if path_exists(spark, path):
                remove_tree(spark, path)
