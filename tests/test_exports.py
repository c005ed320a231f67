"""Tests for reading and validating CSV files."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spendscape.plans import ingest
from spendscape.session import default_options
from spendscape.sources.exports import read_export, read_numbered_lines
from tests import brute_force as brute
from tests.awkward_tables import HEADER
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def data_lines(export_lines):
    return export_lines[
        (export_lines.line_no > 1) & (export_lines.line_text.str.strip(" ") != "")
    ]


def test_load_keeps_all_lines_and_nulls_only_malformed_fields(
    workspace, export_dir, data_lines
):
    parsed = map(brute.parse_line, data_lines.line_text)
    expected = [(name, *values) for name, values in zip(data_lines.file_name, parsed)]
    loaded_df = ingest.load_export(export_dir, workspace)
    assert list(map(repr, collect_sorted_rows(loaded_df))) == sorted(
        map(repr, expected)
    )


def test_row_counts_are_reported(workspace, export_dir, data_lines):
    parsed = map(brute.parse_line, data_lines.line_text)
    complete_count = sum(
        all(value is not None and value == value for value in row) for row in parsed
    )
    assert ingest.load_complete_rows(export_dir, workspace).count() == complete_count
    assert workspace.reported("row_counts") == {
        "rows_read": len(data_lines),
        "rows_kept": complete_count,
    }


def test_every_data_line_is_accepted_or_quarantined(workspace, awkward, data_lines):
    result = ingest.quarantine_export(awkward.table("card_csv_lines"), workspace)
    raw_lines = {
        (row.file_name, row.line_no): row.line_text for row in data_lines.itertuples()
    }
    accepted = collect_sorted_rows(result.accepted)
    rejected = collect_sorted_rows(result.rejected)
    assert sorted(row[:2] for row in accepted + rejected) == sorted(raw_lines)
    assert all(row[2:] == brute.parse_line(raw_lines[row[:2]]) for row in accepted)
    counts = {"accepted": len(accepted), "rejected": len(rejected)}
    assert workspace.reported("line_counts") == counts


def test_lines_are_numbered_across_file_splits(spark, export_dir, export_lines):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        numbered_lines = collect_sorted_rows(read_numbered_lines(spark, export_dir))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(numbered_lines) == sorted(
        export_lines.itertuples(index=False, name=None)
    )


def test_reads_part_files_with_gzip_and_crlf(spark, tmp_path):
    partition_dir = tmp_path / "file_name=march%3A 1+1.csv"
    partition_dir.mkdir()
    (partition_dir / "part-0.csv").write_text(
        f"\ufeff{HEADER}\r\nA,1\r\n", encoding="utf-8"
    )
    (partition_dir / "part-1.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nB,2".encode())
    )
    loaded_df = read_export(spark, str(tmp_path)).select(
        "file_name", "cust_id", "balance"
    )
    assert collect_sorted_rows(loaded_df) == [
        ("march: 1+1.csv", "A", 1.0),
        ("march: 1+1.csv", "B", 2.0),
    ]


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "reversed.csv").write_text(
        ",".join(HEADER.split(",")[::-1]) + "\n1,2\n"
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        read_export(spark, str(tmp_path)).collect()


def test_load_and_validation_read_same_lines(spark, tmp_path, workspace):
    # The input intentionally includes malformed lines.
    valid_line = "A" + ",1" * 17
    lines = [
        HEADER,
        "\t",
        "\f",
        "  ",
        "",
        valid_line + ",x" * 21_000,
        HEADER,
        valid_line,
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines))
    loaded_rows = read_export(spark, str(tmp_path / "odd.csv")).collect()
    expected = [("\t", None), ("\f", None), ("A", 1), ("CUST_ID", None), ("A", 1)]
    assert [(row.cust_id, row.tenure) for row in loaded_rows] == expected
    ingest.quarantine_export(
        read_numbered_lines(spark, str(tmp_path / "odd.csv")), workspace
    )
    assert workspace.reported("line_counts") == {"accepted": 1, "rejected": 4}


@pytest.mark.parametrize("by_name", [False, True])
def test_only_first_line_is_header_regardless_of_file_splits(
    spark, export_dir, by_name
):
    expected = read_export(spark, export_dir).toArrow()
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with default_options(spark, small_split_conf):
        assert_same_rows(
            read_export(spark, export_dir, by_name).drop("id_position"), expected
        )


def test_resolves_columns_by_name_from_each_file_header(spark, tmp_path, workspace):
    input_dir = tmp_path / "exports"
    input_dir.mkdir()
    reversed_fields = [HEADER.split(",")[::-1], [*map(str, range(17, 0, -1)), "R"]]
    (input_dir / "a.csv").write_text(
        "\n".join(",".join(line) for line in reversed_fields)
    )
    (input_dir / "b.csv").write_text(
        'branch,"Tenure",cust_id,TENURE\n7,6,"S, jr",9\n7,n/a\n'
    )
    (input_dir / "c.csv").write_text("balance\n2.5\n")
    loaded_df = read_export(spark, str(input_dir), by_name=True)
    assert collect_sorted_rows(
        loaded_df.select("file_name", "id_position", "cust_id", "balance", "tenure")
    ) == [
        ("a.csv", 18, "R", 1.0, 17),
        ("b.csv", 3, "S, jr", None, 6),
        ("b.csv", 3, None, None, None),
        ("c.csv", None, None, 2.5, None),
    ]
    result = ingest.quarantine_export(
        read_numbered_lines(spark, str(input_dir)), workspace, True
    )
    assert collect_sorted_rows(result.accepted) == [("a.csv", 2, "R", *range(1, 18))]
    assert collect_sorted_rows(
        result.rejected.select("file_name", "line_no", "reason")
    ) == [
        ("b.csv", 2, "missing_value"),
        ("b.csv", 3, "field_count"),
        ("c.csv", 2, "missing_value"),
    ]
