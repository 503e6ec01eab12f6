"""Run-wide settings: the run clock and where a run keeps the tables it writes.

Tables are written below the session's ``spark.checkpoint.dir``, the shared folder a cluster names for
lineage cuts and job output.  Every run takes its own sub-folder, so a job never removes or overwrites
files that another run (or the caller) owns.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

# Run date used by the market and clinical jobs when the caller gives none: the data's reporting date.
DEFAULT_AS_OF = _dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def as_of_datetime(as_of=None) -> _dt.datetime:
    """Normalise a run clock given as None, a date, a datetime or an ISO string to an aware UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            return as_of.replace(tzinfo=_dt.timezone.utc)
        return as_of.astimezone(_dt.timezone.utc)
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=_dt.timezone.utc)
    raise TypeError(f"unsupported as_of value: {as_of!r}")


def as_of_date(as_of=None) -> _dt.date:
    """The calendar date (UTC) of the run clock."""
    return as_of_datetime(as_of).date()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local-mode session without the setting a private temporary folder is created and registered,
    which keeps tests self-contained.  A cluster session must name a shared folder itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach before running jobs"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="refinery-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str = "run") -> str:
    """A fresh, unique folder for one run's tables, below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/refinery/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to executors by value, so Python tasks work on nodes where this
    package is not installed (the functions' own imports must exist there: numpy, pandas, pyspark)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def table_path(workspace: str, table: str) -> str:
    """Location of a named table inside a workspace."""
    return f"{workspace.rstrip('/')}/{table}"
