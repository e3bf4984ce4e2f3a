"""A small edge-case dataset. All rows, including the corrupted ones, are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cineshard.model import COLUMN_TYPES
from cineshard.sources.datasets import SCHEMAS

NAN, INF = float("nan"), float("inf")
BIG_ID = 2**62 + 1
START = datetime(2025, 1, 1, 23, 30, tzinfo=timezone.utc)

ALL_SCHEMAS = SCHEMAS | {
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_extendedprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double",
}


def write_dataset(output_dir: Path, empty: bool = False) -> str:
    for name, rows in tables().items():
        write_rows(output_dir / f"{name}.parquet", name, [] if empty else rows)
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    users = [-3, *range(70), BIG_ID]
    movies = [-7, *range(60), BIG_ID]
    titles = [
        "",
        "Same",
        "same",
        "Same ",
        "Café",
        "Café",
        "\U0001f3ac" * 255,
        'a,"b"::c',
    ]
    genres = [
        "Comedy",
        "Comedy",
        "Romance",
        "comedy",
        "Romance ",
        "Ａ",
        "\U0001f3ac",
        "Unused",
    ]
    tag_contents = ["fun", "fun", "Fun", "", "Ａ", "\U0001f3ac", "unused"]
    tag_keys = {
        (rng.randrange(40), rng.randrange(12), rng.randrange(6)) for _ in range(150)
    }
    order_keys = [-BIG_ID, -1, 0, 7, 7, 7, BIG_ID - 1, BIG_ID]
    return {
        "users": [(user, f"user {user}") for user in users],
        "movies": [(m, titles[m % 8] if m < 24 else f"Movie {m}") for m in movies],
        "genres": list(enumerate(genres)),
        "taginfo": list(enumerate(tag_contents)),
        "hasagenre": [
            (m, g) for m in movies[:50] for g in range(7) if rng.random() < 0.35
        ],
        "ratings": _generate_ratings(rng),
        "tags": [(*key, 1) for key in sorted(tag_keys)],
        "rating_lines": _generate_rating_lines(rng),
        "movierating": _generate_feed(rng),
        "boxoffice": _generate_boxoffice(rng),
        "staged_rows": _generate_staged_rows(),
        "delete_requests": [
            (1, 5, None, None, None, START),
            (2, 5, 4, None, None, None),
            (3, None, None, None, None, START),
            (4, 999, 999, 1, 2, START),
            (5, BIG_ID, 13, None, None, START),
        ],
        "lineitem": [(key, 1, None, 2.5) for key in order_keys],
        "orders": [(key, None, "O", NAN) for key in (-BIG_ID, 3, 7, BIG_ID)],
    }


def _generate_ratings(rng: random.Random) -> list[tuple]:
    """Generate skewed ratings: nearly all users rate movie 0, and user 0 rates nearly all movies."""
    rating_tenths = {
        (user, movie): rng.choice([0, 10, 25, 33, 39, 40, 40, 45, 50, 50])
        for user in [*range(40), BIG_ID]
        for movie in [-7, *range(30), BIG_ID]
        if user == 0 or movie == 0 or rng.random() < 0.3
    }
    rating_tenths |= {(user, 30): 40 for user, movie in rating_tenths if movie == 1}
    # Movies with mean ratings of exactly 0 and exactly 5, giving a similarity of 0.
    rating_tenths |= {(user, 40): 0 for user in (41, 1, 2, 3)} | {
        (42, 41): 50,
        (42, 42): 50,
    }
    # A prediction of exactly 3.9, and a user-movie chain disconnected from the rest of the graph.
    rating_tenths |= {(43, 43): 39} | {
        (45 + i, 45 + i + j): 45 for i in range(12) for j in (0, 1)
    }
    timestamps = [
        0,
        1,
        1_500_000_000,
        1_704_067_199,
        1_704_067_200,
        1_706_745_599,
        1_600_000_000_000,
    ]
    return [
        (*pair, Decimal(n) / 10, rng.choice(timestamps))
        for pair, n in rating_tenths.items()
    ]


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    parseable = [
        "1::2::4.50::1",
        " 007::08::2::1\r",
        "\t1::2::-0::9 ",
        "3::4::5.04::1",
        "3::5::-1::1",
    ]
    parseable += [
        "9" * 18 + "::0::3.25::" + "9" * 30,
        "4::4::3.5000000000000000000001::1",
    ]
    # These lines are deliberately malformed for the tests.
    malformed = [
        "",
        " ",
        "userid::movieid::rating::timestamp",
        "1::2::3",
        "1::2::3::4::5",
        "1,2,3,4",
    ]
    malformed += [
        "1::2::４::1",
        "9" * 19 + "::1::1::1",
        "1::2::3.::4",
        "1::2::3::4\r5::6::1::8",
    ]
    typical = [f"{rng.randrange(9)}::0::{rng.randrange(11) / 2}::5" for _ in range(60)]
    files = {
        "a.dat": typical + parseable,
        "A.dat": parseable[:3] + malformed + parseable,
        "b b.dat": parseable,
        "c.dat": malformed,
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(7 * index - 20, *line) for index, line in enumerate(lines)]


def _generate_feed(rng: random.Random) -> list[tuple]:
    """Generate a rating feed in which a third of the rows are duplicates of a single row."""
    ratings = [
        None,
        NAN,
        INF,
        -INF,
        -0.04,
        -0.05,
        5.04,
        5.05,
        4.35,
        5 / 3,
        1e300,
        1.0000000001,
    ]
    ratings += [half_stars / 2 for half_stars in range(11)] * 3
    delays = [timedelta(0), timedelta(hours=168), timedelta(hours=168, microseconds=1)]
    delays += [
        timedelta(hours=-2),
        timedelta(seconds=0.5),
        timedelta(days=21_000, seconds=0.5),
    ]
    rows = []
    for index in range(300):
        received_at = START + timedelta(hours=index // 40)
        rated_at = None if index % 23 == 0 else received_at - rng.choice(delays)
        user = rng.choice([None, 999, 41, 42, 43, 69, BIG_ID, *range(20)])
        movie = rng.choice([None, 999, 40, 41, 59, 0, 0, 0, 8, 8, 4, 16])
        rows.append(
            (33 * index - 200, user, movie, rng.choice(ratings), rated_at, received_at)
        )
    return rows + rows[::17] + [(20_003, 7, 43, 4.5, START, START)] * 160


def _generate_boxoffice(rng: random.Random) -> list[tuple]:
    amounts = [None, NAN, INF, -INF, 0.0, -5.5, 1e18, *[1000.0] * 6]
    rows = [
        (
            rng.choice([None, 999, 43, 43, *range(30)]),
            rng.choice([None, "north", "south"]),
            rng.choice([rng.choice(amounts), round(rng.lognormvariate(8, 2), 2)]),
        )
        for _ in range(120)
    ]
    return rows + rows[:5]


def _generate_staged_rows() -> list[tuple]:
    # Many of these values are deliberately malformed for the tests.
    ids = [" 80 ", "+80", "0080", "-0", "", "1e3", "8.0", "\t8", "8\n", "８", None]
    ids += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 40 + "81"]
    ratings = [
        "4.25",
        "5.04",
        "5.05",
        "-0.04",
        "-0.05",
        "9.94",
        "9.95",
        " +3 ",
        "4.",
        ".5",
        "NaN",
    ]
    ratings += ["5.04" + "9" * 60, "0" * 50 + "4.5", "9" * 50, "", None]
    rows = [
        dict(table_name="ratings", userid="80", movieid="1", rating="4", ts="1"),
        *(
            dict(table_name="users", userid=text, name="n", rating="unused")
            for text in ids
        ),
        *(
            dict(
                table_name="ratings",
                userid="69",
                movieid=str(movie),
                rating=text,
                ts="1",
            )
            for movie, text in enumerate(ratings)
        ),
        dict(table_name="movies", movieid="90", title="\U0001f3ac" * 256),
        dict(table_name="movies", movieid="91", title=None),
        dict(table_name="movies", movieid="91", title="\U0001f3ac" * 255),
        dict(table_name="hasagenre", movieid="90", genreid="1"),
        dict(table_name="hasagenre", movieid="91", genreid="1"),
        dict(table_name="hasagenre", movieid="91", genreid="01"),
        dict(table_name="tags", userid="404", movieid="1", tagid="404", ts="x"),
        dict(table_name="tags", userid="1", movieid="1", tagid="9", ts="-1"),
        dict(table_name="taginfo", tagid="9", content=""),
        dict(table_name="genres", genreid="1", name="again"),
        dict(table_name="ratings", userid="0", movieid="0", rating="1", ts="1"),
        *[dict(table_name="ratings", userid="404", movieid="0", rating="1", ts="1")]
        * 25,
        *(dict(table_name=name, userid="x") for name in (None, "Users", "users ")),
    ]
    columns = ["table_name", *COLUMN_TYPES]
    return [(3 * index, *map(row.get, columns)) for index, row in enumerate(rows)]
