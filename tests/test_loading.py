import pytest

from cineshard.errors import RejectedInputError
from cineshard.loading.ratings import append_valid_files, load_rating_files
from cineshard.sources.rating_files import read_ordered_lines
from tests.helpers import to_multiset, column, stopped_before


@pytest.fixture
def incoming(tmp_path):
    """Create an input directory with one valid file and one with deliberately malformed lines."""
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    (input_dir / "good.dat").write_bytes(
        b"1::2::5::9\r\n 01::2::5.0::9\t\n3::4::-7.25::9"
    )
    (input_dir / "mixed.dat").write_bytes(
        b"5::6::1::9\n\n5::7::1::9\r5::8::1::9\n5::9::1\n"
    )
    return input_dir


def test_load_overwrites_table_and_quarantines_malformed_lines(incoming, warehouse):
    for _ in range(2):
        loaded = load_rating_files(str(incoming), warehouse, "ratings")
    assert to_multiset(loaded) == {(1, 2, 5.0): 2, (3, 4, -7.25): 1, (5, 6, 1.0): 1}
    quarantined = warehouse["ratings_bad_lines"]
    assert column(quarantined, "line") == ["", "5::7::1::9\r5::8::1::9", "5::9::1"]
    assert all(name.endswith("/mixed.dat") for name in column(quarantined, "file_name"))


def test_failed_strict_load_preserves_existing_table(incoming, warehouse):
    load_rating_files(str(incoming / "good.dat"), warehouse, "ratings", strict=True)
    with pytest.raises(RejectedInputError, match="mixed.dat"):
        load_rating_files(str(incoming), warehouse, "ratings", strict=True)
    assert warehouse["ratings"].count() == 3


def test_file_append_is_atomic_and_idempotent(spark, incoming, warehouse):
    def append():
        report = append_valid_files(
            read_ordered_lines(spark, str(incoming)), warehouse, "ratings"
        )
        return [row[1:] for row in report.sort("file_name").collect()]

    with stopped_before("ratings"):
        append()
    for _ in range(2):
        assert append() == [(3, 0, None, 3, 2.75), (4, 3, 2, 0, None)]
        assert warehouse["ratings"].count() == 3

    (incoming / "mixed.dat").write_text("5::6::1::9\n")
    assert append() == [(3, 0, None, 3, 2.75), (1, 0, None, 1, 1.0)]
    assert column(warehouse["ratings"], "userid") == [1, 1, 3, 5]
