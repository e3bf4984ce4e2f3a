from pathlib import Path

import pytest

from cineshard.catalog import all_queries
from cineshard.cli import main
from cineshard.fragments.lookups import RANGE_TABLE
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.operators.ordering import read_sorted
from tests.helpers import to_multiset, column


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_query_accepts_options(spark, odd_dir, capsys):
    main(["user_ratings", odd_dir, "--userid", "43"])
    assert "|43     |3.9   |" in capsys.readouterr().out


def test_save_to_writes_full_result(spark, odd_dir, warehouse):
    main(["title_avg_rating", odd_dir, "--save-to", warehouse.path("titles")])
    assert to_multiset(warehouse["titles"]) == to_multiset(
        all_queries()["title_avg_rating"](spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        ("range_insert", "refused_inserts"),
        ("round_robin_insert", "base_ratings"),
        ("append_rating_files", "ratings"),
        ("cascade_delete", "tags"),
        ("refresh_reports_after_delete", "title_ratings"),
        ("parallel_join", "ratings_with_takings"),
    ],
)
def test_job_persists_tables_and_is_idempotent(odd_dir, warehouse, query, table):
    contents = []
    for _ in range(2):
        main([query, odd_dir, "--output-dir", warehouse.folder])
        contents.append(to_multiset(warehouse[table]))
    assert contents[0] and contents[0] == contents[1]


def test_follow_files_loads_each_file_once(tmp_path, warehouse):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for movie in (10, 11):
        (incoming / f"{movie}.dat").write_text(f"1::{movie}::5::0\n")
        main(["follow_files", str(incoming), warehouse.folder, "ratings"])
    assert column(warehouse["ratings"], "movieid") == [10, 11]


def test_exports_lookup_from_text_files_end_to_end(spark, tmp_path, warehouse, capsys):
    file = tmp_path / "ratings.dat"
    file.write_text("1::10::5::0\n1::11::2::0\n1::12::4.5::0\n")
    main(["export_lookups", str(file), warehouse.folder, "--range-fragments", "2"])
    main(
        ["look_up", warehouse.folder, "4", "4.5", "--export-to", str(tmp_path / "out")]
    )
    export_dir = Path(capsys.readouterr().out.splitlines()[-1])
    lines = "".join(part.read_text() for part in export_dir.glob("part-*")).splitlines()
    assert sorted(lines) == [
        "RangeRatingsPart1,1,12,4.5",
        "RoundRobinRatingsPart2,1,12,4.5",
    ]


def test_data_error_prints_message_and_exits_nonzero(spark, warehouse, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["look_up", warehouse.folder, "1", "2"])
    assert exc_info.value.code == 1 and "TableNotFoundError" in capsys.readouterr().err


def test_refragment_and_audit(spark, warehouse, capsys):
    base_df = warehouse.store("base", spark.range(7))
    RoundRobinLayout.build(base_df, warehouse.table("dealt"), ["id"], 5)
    main(["refragment", warehouse.path("dealt"), "2"])
    main(
        [
            "audit_layout",
            warehouse.path("base"),
            warehouse.path("dealt"),
            "2",
            "--order",
            "id",
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("true") == 2 and "false" not in stdout
    warehouse.store("base", spark.range(7, 8), "append")
    main(
        [
            "repair_layout",
            warehouse.path("base"),
            warehouse.path("dealt"),
            "--order",
            "id",
        ]
    )
    assert "rewrote the fragments [1]" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("build", "fragment"),
    [(["fragment_by_range"], 2), (["fragment_round_robin", "--order", "movieid"], 3)],
)
def test_load_fragment_and_insert_step_by_step(tmp_path, warehouse, build, fragment):
    file = tmp_path / "ratings.dat"
    base = warehouse.path("base")
    layout = warehouse.path("layout")
    file.write_text("1::10::5::0\n1::11::2::0\n1::12::4.5::0")
    main(["load_files", str(file), warehouse.folder, "base"])
    main([build[0], base, layout, *build[1:]])
    main(["insert_rating", layout, "100", "2", "3", "--base", base])
    assert column(warehouse["layout"].filter("userid = 100"), "fragment") == [fragment]
    assert warehouse["base"].count() == 4
    main(["drop", layout])
    assert "layout" not in warehouse.names()


def test_commands_chain_through_stored_tables(odd_dir, tmp_path, warehouse):
    file = tmp_path / "ratings.dat"
    path = warehouse.path
    file.write_text("1::2::5::0\n1::1::2::0\n1::404::4.5::0")
    main(["append_files", str(file), warehouse.folder, "loaded"])
    main(
        [
            "join",
            path("loaded"),
            f"{odd_dir}/movies.parquet",
            "movieid",
            "movieid",
            path("joined"),
        ]
    )
    main(["sort", path("joined"), "rating", path("sorted")])
    titles_df = read_sorted(warehouse.table("sorted")).select("position", "title1")
    assert dict(titles_df.collect()) == {0: "Same", 1: "same"}
    main(
        [
            "fragment_files",
            str(file),
            path("loaded"),
            warehouse.folder,
            "--fragments",
            "2",
        ]
    )
    assert column(warehouse[RANGE_TABLE], "fragment") == [0, 0, 1, 1, 1, 1]


def test_round_robin_partitioning_and_audit_use_file_order(tmp_path, warehouse, capsys):
    file = tmp_path / "ratings.dat"
    base = warehouse.path("base")
    layout = warehouse.path("layout")
    file.write_text("".join(f"1::{movie}::3::0\n" for movie in (7, 3, 9, 1)))
    main(["load_files", str(file), warehouse.folder, "base"])
    main(["fragment_round_robin", base, layout, "--fragments", "3"])
    for movie in ("5", "2"):
        main(["insert_rating", layout, "1", movie, "3", "--base", base])
    assert [row.movieid for row in sorted(warehouse["layout"].collect())] == [
        7,
        3,
        9,
        1,
        5,
        2,
    ]
    main(["compact", base])
    main(["repair_layout", base, layout])
    assert "all fragments are sound" in capsys.readouterr().out


@pytest.mark.parametrize(
    "build", [["fragment_by_range"], ["fragment_round_robin", "--order", "movieid"]]
)
def test_insert_rejects_plain_parquet_base(spark, warehouse, capsys, build):
    base = warehouse.path("base")
    layout = warehouse.path("layout")
    spark.range(4).selectExpr(
        "id AS userid", "id AS movieid", "3D AS rating"
    ).write.parquet(base)
    main([build[0], base, layout, *build[1:]])
    paths_before = sorted(Path(warehouse.folder).rglob("*"))
    with pytest.raises(SystemExit):
        main(["insert_rating", layout, "100", "2", "3", "--base", base])
    assert "NotATableError" in capsys.readouterr().err
    assert sorted(Path(warehouse.folder).rglob("*")) == paths_before
