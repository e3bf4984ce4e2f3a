"""Columns, keys and value constraints of the seven-table movie data model."""

from dataclasses import dataclass
from decimal import Decimal

MIN_RATING = 0
MAX_RATING = 5
# Ratings and predictions above this value mean that the user likes the movie.
LIKE_THRESHOLD = Decimal("3.9")
MAX_TEXT_LENGTH = 255
# 2024-01-01T00:00:00Z: the default cutoff between historical ratings and the holdout test set.
HOLDOUT_START_TS = 1_704_067_200

RATING_TYPE = "decimal(2,1)"
COLUMN_TYPES = {
    "userid": "bigint",
    "movieid": "bigint",
    "tagid": "bigint",
    "genreid": "bigint",
    "name": "string",
    "title": "string",
    "content": "string",
    "rating": RATING_TYPE,
    "ts": "bigint",
}

# Maps each id column to the table where it is the primary key.
PARENT_TABLE_BY_KEY = {
    "userid": "users",
    "movieid": "movies",
    "tagid": "taginfo",
    "genreid": "genres",
}
ID_COLUMNS = tuple(PARENT_TABLE_BY_KEY)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. All columns are required, and the id columns form the primary key."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column in PARENT_TABLE_BY_KEY)

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        return tuple(
            column for column in self.key if PARENT_TABLE_BY_KEY[column] != self.name
        )

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in self.columns)


PARENT_TABLES = (
    TableSpec("users", ("userid", "name")),
    TableSpec("movies", ("movieid", "title")),
    TableSpec("taginfo", ("tagid", "content")),
    TableSpec("genres", ("genreid", "name")),
)
CHILD_TABLES = (
    TableSpec("ratings", ("userid", "movieid", "rating", "ts")),
    TableSpec("tags", ("userid", "movieid", "tagid", "ts")),
    TableSpec("hasagenre", ("movieid", "genreid")),
)
MODEL_TABLES = PARENT_TABLES + CHILD_TABLES
