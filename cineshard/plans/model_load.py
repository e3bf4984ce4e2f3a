"""Loads staged text rows into the stored movie model, enforcing all of its constraints."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cineshard.errors import raise_on_violations
from cineshard.integrity.checks import ACCEPTED, validate_staged_rows
from cineshard.model import CHILD_TABLES, MODEL_TABLES, PARENT_TABLES, TableSpec
from cineshard.plans.runs import resumable_run
from cineshard.session import run_concurrently
from cineshard.sources.datasets import TableProvider
from cineshard.sources.literals import empty_frame
from cineshard.sources.scratch import saved, scratch_scope
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_rows"
_REJECTED = "refused"


def load_staged_rows(
    staged: DataFrame,
    model: Warehouse,
    seed_tables: TableProvider | None = None,
    strict: bool = False,
    run: str | None = None,
) -> DataFrame:
    """Append valid staged rows to ``model`` and return each row's validation ``verdict``.

    Missing tables are created with their declared schema, either from ``seed_tables`` or empty.
    Invalid rows are written unchanged to ``quarantined_rows`` with their verdicts. In strict
    mode, any invalid row raises ``RejectedInputError`` before anything is written.

    Verdicts are persisted first, because a restart could not recompute them from a partially
    loaded model. Parent tables are written before child tables, so an interruption never leaves
    orphan rows. Rerunning on the same files resumes an interrupted load; a new ``run`` name
    starts a new load instead.
    """
    with resumable_run(staged, model, run) as batch:
        return _load(staged, model, seed_tables, strict, batch)


def _load(
    staged: DataFrame,
    model: Warehouse,
    seed_tables: TableProvider | None,
    strict: bool,
    batch: Batch,
) -> DataFrame:
    verdicts = model.table(f"_verdicts/{batch.name}")

    def read_existing_rows(spec: TableSpec) -> DataFrame:
        if model.table(spec.name).exists():
            return model[spec.name]
        if seed_tables is None:
            return empty_frame(model.spark, spec.schema)
        return seed_tables[spec.name].to(StructType.fromDDL(spec.schema))

    if not verdicts.exists():
        with scratch_scope(model.spark):
            validated = validate_staged_rows(
                staged, {spec.name: read_existing_rows(spec) for spec in MODEL_TABLES}
            )
            is_accepted = F.col("verdict") == ACCEPTED
            if strict:
                validated = saved(validated)
                raise_on_violations(
                    validated.filter(~is_accepted),
                    "staged rows break the model's rules",
                )
            destination = F.when(is_accepted, F.col("table_name")).otherwise(_REJECTED)
            verdicts.replace(
                validated.withColumn("goes_to", destination), partition_by="goes_to"
            )

    def append_accepted(spec: TableSpec) -> None:
        table = model.table(spec.name)
        accepted = verdicts.read_partitions([spec.name]).select(*spec.columns)
        table.append(
            accepted if table.exists() else read_existing_rows(spec).union(accepted),
            batch,
        )

    def quarantine_rejected() -> None:
        rejected = verdicts.read_partitions([_REJECTED]).select("row_id", "verdict")
        model.table(QUARANTINE_TABLE).append(staged.join(rejected, "row_id"), batch)

    run_concurrently(
        model.spark,
        [
            quarantine_rejected,
            *(partial(append_accepted, spec) for spec in PARENT_TABLES),
        ],
    )
    run_concurrently(
        model.spark, [partial(append_accepted, spec) for spec in CHILD_TABLES]
    )
    return verdicts.read().select("row_id", "table_name", "verdict")
