"""Storage locations for job results and intermediate data.

Intermediate data is written to the shared folder set by ``spark.checkpoint.dir``, so it survives
executor loss. Results are also written there when the caller specifies no output folder.
"""

import os
import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "BEATBOOK_LOCAL_DIR"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Sessions with the same setting get the same folder.

    In local mode, an unconfigured folder falls back to the ``BEATBOOK_LOCAL_DIR`` environment
    variable, then to a subfolder of the warehouse directory.
    """
    sc = spark.sparkContext
    # Spark stores checkpoints in a per-application subfolder, so take its parent.
    checkpoint_root = (sc.getCheckpointDir() or "").rpartition("/")[0]
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_root
    if not folder and re.fullmatch(r"local(\[.*\])?", sc.master):
        default_folder = join_path(
            spark.conf.get("spark.sql.warehouse.dir"), "beatbook-work"
        )
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE, default_folder)
    if not folder:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if not checkpoint_root:
        sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def join_path(folder: str, name: str) -> str:
    """Append ``name`` to ``folder``, which may be any URI that Spark supports."""
    return f"{str(folder).rstrip('/')}/{name}"


def resolve_table_folder(
    spark: SparkSession, name: str, output_dir: str | None = None
) -> str:
    """Return the folder of a table shared across runs, or a new unique one without ``output_dir``."""
    parent = output_dir or join_path(
        get_shared_folder(spark), f"beatbook-{uuid.uuid4().hex}"
    )
    return join_path(parent, name)


def resolve_run_folder(
    spark: SparkSession,
    name: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> str:
    """Return a run's output folder, ``<name>_<run_id>``. The run ID defaults to the application ID.

    An explicit ``run_id`` always resolves to the same folder, so the run can be restarted.
    """
    if run_id is None:
        return resolve_table_folder(
            spark, f"{name}_{spark.sparkContext.applicationId}", output_dir
        )
    if not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(
            f"a run id may hold letters, digits, '_', '.' and '-', not {run_id!r}"
        )
    return join_path(
        output_dir or join_path(get_shared_folder(spark), "beatbook"),
        f"{name}_{run_id}",
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions in a thread pool so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
