"""Stores job outputs as named tables under one root folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cineshard.sources import files
from cineshard.sources.scratch import new_scratch_folder
from cineshard.sources.tables import Table

_WRITE_MODES = {
    "create": Table.create,
    "append": Table.append,
    "replace": Table.replace,
}


@dataclass(frozen=True)
class Warehouse:
    """A folder of stored tables. Use ``warehouse[name]`` to read a table."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts until the application ends."""
        return cls(spark, new_scratch_folder(spark))

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Warehouse":
        """Return the warehouse in ``folder``, or a temporary one if no folder is given."""
        return cls.temporary(spark) if folder is None else cls(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def names(self) -> list[str]:
        """Return the sorted names of the existing tables."""
        entries = files.list_names(self.spark, self.folder)
        return [name for name in entries if self.table(name).exists()]

    def store(self, name: str, df: DataFrame, mode: str = "create") -> DataFrame:
        """Write ``df`` in ``create``, ``append`` or ``replace`` mode; return the whole table."""
        if mode not in _WRITE_MODES:
            raise ValueError(f"mode must be one of {list(_WRITE_MODES)}, not {mode!r}")
        table = self.table(name)
        _WRITE_MODES[mode](table, df)
        return table.read()

    def sql(self, query: str, *names: str) -> DataFrame:
        """Run Spark SQL over the named tables, which the query references as ``{name}``."""
        return self.spark.sql(query, **{name: self[name] for name in names})
