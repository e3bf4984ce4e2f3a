"""Validate staged rows against the model's constraints, individually or all together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.functions.numbers import is_valid_rating
from cineshard.integrity.staging import (
    has_known_table,
    has_cast_failure,
    has_missing_value,
    filter_by_tables,
    uses,
    with_types,
)
from cineshard.integrity.stored import unpivot_ids, parent_ids, union_model_tables
from cineshard.model import (
    CHILD_TABLES,
    COLUMN_TYPES,
    ID_COLUMNS,
    MAX_RATING,
    MIN_RATING,
    MODEL_TABLES,
    PARENT_TABLES,
)
from cineshard.operators.sizing import prune_lookup, estimate_partitions_for_memory
from cineshard.operators.skew import find_hot_keys, salted_join
from cineshard.sources.datasets import TableProvider
from cineshard.sources.scratch import saved

ACCEPTED = "accepted"

# Composite key shared by all seven tables; id columns that a table lacks are set to 0.
_KEY = ["table_name", *ID_COLUMNS]


def find_null_violations(staged_df: DataFrame) -> DataFrame:
    """Return one row for each null required column in each staged row."""
    null_columns = F.array(
        *(F.when(has_missing_value([column]), F.lit(column)) for column in COLUMN_TYPES)
    )
    return (
        staged_df.filter(has_missing_value(COLUMN_TYPES))
        .select("row_id", F.explode(null_columns).alias("column_name"), "table_name")
        .filter(F.col("column_name").isNotNull())
    )


def find_out_of_range_ratings(staged_df: DataFrame) -> DataFrame:
    """Return staged ratings that cast successfully but are out of range after rounding."""
    return (
        with_types(staged_df.filter(uses("rating")))
        .select("row_id", "rating")
        .filter(~F.col("rating").between(MIN_RATING, MAX_RATING))
    )


def find_duplicate_keys(staged_df: DataFrame, model: TableProvider) -> DataFrame:
    """Return one row per table and key that occurs more than once across stored and staged rows.

    Rows with a null or unparseable key are ignored. Staged keys and stored hot keys are
    pre-aggregated, so even a heavily repeated key is shuffled only once per task. The other stored
    keys are mostly unique, so they are repartitioned before aggregation to bound hash table size.
    """
    staged_keys_df = (
        _typed_ids(staged_df)
        .filter(~has_missing_value(ID_COLUMNS))
        .fillna(0, list(ID_COLUMNS))
    )
    stored_keys_df = _stored_keys(model)
    is_hot = find_hot_keys(stored_keys_df, *_KEY).is_hot()
    num_partitions = estimate_partitions_for_memory(
        staged_df.sparkSession, stored_keys_df.count() + staged_df.count()
    )
    counts_df = (
        staged_keys_df.unionByName(
            stored_keys_df.filter(is_hot), allowMissingColumns=True
        )
        .groupBy(*_KEY)
        .agg(
            F.count_if(F.isnull("row_id")).alias("stored_count"),
            F.count("row_id").alias("staged_count"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    initial_counts = {"stored_count": F.lit(1), "staged_count": F.lit(0)}
    key_parts = [
        F.when(uses(column), F.col(column).cast("string")) for column in ID_COLUMNS
    ]
    return (
        counts_df.unionByName(
            stored_keys_df.filter(~is_hot).withColumns(initial_counts),
            allowMissingColumns=True,
        )
        .repartition(num_partitions, *_KEY)
        .groupBy(*_KEY)
        .agg(
            F.concat_ws(",", *key_parts).alias("key_text"),
            F.sum("stored_count").alias("stored_count"),
            F.sum("staged_count").alias("staged_count"),
            F.min("first_row_id").alias("first_row_id"),
        )
        .filter(F.col("stored_count") + F.col("staged_count") > 1)
        .drop(*ID_COLUMNS)
    )


def find_foreign_key_violations(
    staged_df: DataFrame, model: TableProvider
) -> DataFrame:
    """Return one row per staged child row and parseable id with no stored or staged parent."""
    return _find_orphans(_typed_ids(staged_df), model)


def validate_staged_rows(staged_df: DataFrame, model: TableProvider) -> DataFrame:
    """Return every staged row, cast to the model's types, with its first violation or ``accepted``.

    Constraints are checked in the order ``unknown_table``, ``type``, ``not_null``, ``domain``,
    ``foreign_key``, ``primary_key``. A parent may be staged after its child. If several rows share
    a new key, the one with the lowest ``row_id`` is accepted.

    No iteration is needed. A parent row that passes the row-level checks is either accepted or
    duplicates an existing id, so its id exists either way. A child's foreign keys make up its
    entire primary key, so rows that share a key are either all orphans or none are.
    """
    row_violation = (
        F.when(~has_known_table(), "unknown_table")
        .when(has_cast_failure(), "type")
        .when(has_missing_value(COLUMN_TYPES), "not_null")
        .when(uses("rating") & ~is_valid_rating(F.col("rating")), "domain")
    )
    typed_df = with_types(staged_df)
    checked_df = saved(
        typed_df.select(
            "row_id", "table_name", *COLUMN_TYPES, row_violation.alias("fault")
        )
    )
    candidates_df = checked_df.filter(F.col("fault").isNull())

    orphans_df = _find_orphans(candidates_df, model)
    keys_df = (
        candidates_df.fillna(0, list(ID_COLUMNS))
        .groupBy(*_KEY)
        .agg(F.min("row_id").alias("first"))
    )
    new_keys_df = keys_df.join(
        prune_lookup(_stored_keys(model), keys_df, *_KEY), _KEY, "left_anti"
    )
    key_checks_df = (
        orphans_df.select("row_id", F.lit(True).alias("orphan"))
        .union(new_keys_df.select("first", F.lit(False)))
        .groupBy("row_id")
        .agg(
            F.when(F.bool_or("orphan"), "foreign_key")
            .otherwise(ACCEPTED)
            .alias("finding")
        )
    )
    validation_status = F.coalesce("fault", "finding", F.lit("primary_key")).alias(
        "verdict"
    )
    validated_df = checked_df.join(key_checks_df, "row_id", "left")
    return validated_df.select("row_id", "table_name", *COLUMN_TYPES, validation_status)


def _typed_ids(staged_df: DataFrame) -> DataFrame:
    return with_types(filter_by_tables(staged_df, MODEL_TABLES)).select("row_id", *_KEY)


def _stored_keys(model: TableProvider) -> DataFrame:
    return union_model_tables(model).select(*_KEY).fillna(0)


def _find_orphans(df: DataFrame, model: TableProvider) -> DataFrame:
    """Check all seven foreign keys with a single anti join on (column name, id)."""
    join_keys = ["column_name", "id"]
    children_df = unpivot_ids(
        filter_by_tables(df, CHILD_TABLES), "row_id", "table_name"
    )
    staged_parents_df = unpivot_ids(filter_by_tables(df, PARENT_TABLES)).distinct()
    parents_df = prune_lookup(parent_ids(model), children_df, *join_keys).union(
        staged_parents_df
    )
    unmatched_df = salted_join(children_df, parents_df, join_keys, "left_anti")
    return unmatched_df.select(
        "row_id", "column_name", "table_name", F.col("id").alias("missing_id")
    )
