"""Batch identifiers for job runs."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cineshard.sources import files
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse


def create_run_batch(run: str | None) -> Batch:
    """Create the batch for a run's writes. An unnamed run gets a unique name and starts over."""
    return Batch(run or f"run-{uuid.uuid4().hex}")


@contextmanager
def resumable_run(
    source: DataFrame, output: Warehouse, run: str | None
) -> Iterator[Batch]:
    """Yield the batch for an append job, which must resume rather than start over if interrupted.

    An unnamed run derives its name from its input file paths and the number of completed runs on
    them. The completion marker is written last, so every retry until then gets the same name.
    """
    if run is not None:
        yield Batch(run)
        return
    input_hash = hashlib.sha256(
        "\n".join(sorted(source.inputFiles())).encode()
    ).hexdigest()[:16]
    completed_runs = files.list_matching_names(
        output.spark, output.path("_runs"), f"{input_hash}-*.done"
    )
    run_name = f"{input_hash}-{len(completed_runs)}"
    yield Batch(run_name)
    files.publish_text(output.spark, output.path(f"_runs/{run_name}.done"), "")
