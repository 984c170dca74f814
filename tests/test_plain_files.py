"""Tests for importing and validating plain CSV files."""

import pytest

from ratelane.errors import DataQualityError, InputError
from ratelane.jobs.plain_files import import_plain_files, validate_file_pair
from ratelane.schemas import SCENARIO_FILE
from ratelane.sources.outputs import Outputs
from ratelane.sources.plain_files import read_lines, split_into_lines
from ratelane.sources.scratch import create_local_df
from ratelane.sources.tables import read_table
from tests.support import read_published_csv


def rate_file(rate):
    return "load_id,predicted_rate\r\n" + "".join(
        f"TE-{number},{rate}\r\n" for number in (3, 1, 2)
    )


def curve_file(rate):
    lines = [
        f"Ashby,Brent,360,Dry Van,32000,2025-12-{day:02d},{rate}"
        for day in range(1, 32)
    ]
    return "\n".join([",".join(SCENARIO_FILE.names), *lines])


@pytest.fixture(scope="module")
def imported_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("desk")
    contents = {"forms": rate_file("") + "cut off", "what_if": curve_file("")}
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    for _ in range(2):
        import_plain_files(
            spark,
            str(folder),
            str(folder),
            **{name: f"{folder}/{name}.csv" for name in contents},
        )
    return str(folder)


def test_import_preserves_row_order_and_is_idempotent(spark, imported_dir):
    template = (
        read_table(spark, imported_dir, "rate_template").orderBy("line_no").collect()
    )
    assert [(row.load_id, row.predicted_rate) for row in template] == [
        ("TE-3", None),
        ("TE-1", None),
        ("TE-2", None),
    ]
    assert (
        read_table(spark, imported_dir, "scenarios")
        .groupBy("scenario_id")
        .count()
        .first()["count"]
        == 31
    )
    [rejected_line] = (
        Outputs(spark, imported_dir).stored_table("unimported_lines").collect()
    )
    assert rejected_line[1:] == (5, "cut off", "field_count")


def test_missing_path_error_identifies_the_input(spark, tmp_path):
    with pytest.raises(InputError, match="the delivery input is missing"):
        import_plain_files(
            spark, str(tmp_path), deliveries=str(tmp_path / "nothing.csv")
        )


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 3001))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = read_lines(session, str(tmp_path), "the lines").collect()
    assert len({(row.file_id, row.line_no) for row in lines}) == 6000
    assert all(row.line == str(row.line_no) for row in lines)


def test_read_lines_matches_split_into_lines(spark, tmp_path):
    content = "\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}a\r\n\nb\rc\n\n"
    (tmp_path / "file").write_bytes(content.encode())
    table_lines = split_into_lines(
        create_local_df(spark, [(content,), ("",), (None,)], "content string"),
        "content",
    )
    expected = list(enumerate(["\N{BYTE ORDER MARK}a\r", "", "b\rc", ""], start=1))
    file_lines = read_lines(spark, str(tmp_path), "the file").drop("file_id")
    assert sorted(table_lines.collect()) == sorted(file_lines.collect()) == expected


@pytest.mark.parametrize(
    "rates, curve, complaint",
    [
        (rate_file(900), curve_file(800), None),
        (
            rate_file(900).replace("load_id", "id"),
            curve_file(800),
            "columns are not exactly load_id",
        ),
        (rate_file(900).replace("TE-2", "TE-9"), curve_file(800), "1 missing, 1 extra"),
        (rate_file(900), curve_file(0), "price curve has rates of zero or less"),
        (rate_file(900), "", "price curve is empty"),
    ],
)
def test_validate_file_pair_accepts_valid_and_rejects_invalid(
    spark, imported_dir, tmp_path, rates, curve, complaint
):
    (tmp_path / "rates.csv").write_bytes(rates.encode())
    (tmp_path / "curve.csv").write_bytes(curve.encode())
    kwargs = {
        "rate_file": str(tmp_path / "rates.csv"),
        "curve_file": str(tmp_path / "curve.csv"),
        "batch_id": read_table(spark, imported_dir, "rate_template").first().batch_id,
        "scenario_id": read_table(spark, imported_dir, "scenarios").first().scenario_id,
    }
    if complaint:
        with pytest.raises(DataQualityError, match=complaint):
            validate_file_pair(spark, imported_dir, **kwargs)
    else:
        assert validate_file_pair(
            spark, imported_dir, str(tmp_path), **kwargs
        ).first() == ("accepted", 3, 31)
        assert read_published_csv(
            tmp_path, "accepted_curves"
        ).date.is_monotonic_increasing
