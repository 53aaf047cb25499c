"""Checkpoint the stages of a long-running job so that a restart can skip completed ones."""

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from placefill.sources.filesystem import HadoopPath


@dataclass(frozen=True)
class StageResult:
    """A completed stage's output folder, and whether it was reused from an earlier run."""

    folder: str
    reused: bool


def run_stage(
    spark: SparkSession,
    work_dir: str,
    name: str,
    depends_on: Sequence[str],
    build: Callable[[str], None],
) -> StageResult:
    """Call ``build`` with a new folder under ``work_dir``, unless the stage has completed with the same dependencies.

    A stage is complete once a marker file points to its folder. The marker is written last and atomically,
    so partial output is never used. Nothing is overwritten: different dependencies produce a different marker.
    """
    digest = hashlib.sha256(json.dumps(list(depends_on)).encode()).hexdigest()[:16]
    marker = HadoopPath(spark, f"{work_dir}/{name}-{digest}.done")
    reused = marker.exists()
    if not reused:
        folder = f"{name}-{uuid.uuid4().hex[:16]}"
        build(f"{work_dir}/{folder}")
        marker.publish_text(folder)
    return StageResult(f"{work_dir}/{marker.read_text()}", reused)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or under ``path`` is added, removed or rewritten.

    Reads file metadata only.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        tuple(
            files.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )
    )
