import pytest

from cineshard.cli import main
from cineshard.errors import LayoutError
from cineshard.fragments.dealing import partition_table_round_robin, layout_table_name
from tests.helpers import as_another_process, column


def write_files(folder, movies_by_filename):
    folder.mkdir()
    for name, movies in movies_by_filename.items():
        (folder / name).write_text("".join(f"1::{movie}::3::0\n" for movie in movies))
    return str(folder)


def test_row_order_is_preserved_across_loads_inserts_and_compaction(
    tmp_path, warehouse, capsys
):
    def run(*command):
        with as_another_process():
            main(command)

    def get_assignments():
        return [
            (row.fragment, row.movieid) for row in sorted(warehouse[name].collect())
        ]

    name = layout_table_name("base")
    folder = warehouse.folder
    base, layout, ranges = map(warehouse.path, ("base", name, "ranges"))
    first_dir = write_files(
        tmp_path / "z", {"a!": [9], "a b": [7, "bad", 3], "a+ ": [1]}
    )
    second_dir = write_files(tmp_path / "y", {"a": [8, "worse", 2]})
    run("load_files", first_dir, folder, "base")
    run("fragment_by_range", base, ranges)
    run("insert_rating", ranges, "1", "50", "3", "--base", base)
    for _ in range(2):
        run("load_more_files", second_dir, folder, "base", "--run", "retried")
    run("deal", folder, "base")
    run("insert_rating", layout, "1", "40", "3", "--base", base)
    run("repair_layout", base, layout)
    assert "all fragments are sound" in capsys.readouterr().out
    movies = [7, 3, 9, 1, 50, 8, 2, 40]
    assert get_assignments() == [(i % 5, movie) for i, movie in enumerate(movies)]

    run("append_files", write_files(tmp_path / "x", {"a": [6, 4]}), folder, "base")
    run("compact", base)
    run("deal", folder, "base", "--fragments", "3")
    assert get_assignments() == [
        (i % 3, movie) for i, movie in enumerate([*movies, 6, 4])
    ]
    assert column(warehouse["base_bad_lines"], "line") == [
        "1::bad::3::0",
        "1::worse::3::0",
    ]


def test_rejects_table_without_row_order(spark, warehouse):
    warehouse.store("unordered", spark.range(3))
    with pytest.raises(LayoutError):
        partition_table_round_robin(warehouse, "unordered")
    assert warehouse.names() == ["unordered"]
