"""Tests for reading record files. All records, including malformed ones, are synthetic."""

import csv
import json
import random

import pytest

from tallyhouse.errors import SchemaMismatch
from tallyhouse.sources.record_files import read_records, write_records
from tests.support import to_multiset, make_input_df

NAMES = [
    "007",
    " padded\t",
    'a,"b"',
    "back\\slash\\",
    '\\"',
    "one\ntwo",
    "x\r\ny\rz",
    "null",
    "é🙂",
]
RECORDS = [
    {"first_name": name, "record_id": n, "received_at": None, "record_type": "patient"}
    for n, name in enumerate(NAMES)
]
EXPECTED = to_multiset((n, name, None) for n, name in enumerate(NAMES))


def read_names(spark, path, file_format):
    rows = read_records(spark, str(path), file_format, ["first_name"]).collect()
    return to_multiset((row.record_id, row.first_name, row.unreadable) for row in rows)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    records = [*RECORDS, {"record_id": 98, "first_name": ""}, {"record_id": 99}]
    write_records(
        make_input_df("intake_records", records), str(tmp_path / "out"), file_format
    )
    expected = EXPECTED + to_multiset([(98, "", None), (99, None, None)])
    assert read_names(spark, tmp_path / "out", file_format) == expected


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
@pytest.mark.parametrize("order", [list, reversed])
def test_csv_columns_are_matched_by_name(spark, tmp_path, line_end, encoding, order):
    with (tmp_path / "records.csv").open("w", encoding=encoding, newline="") as file:
        writer = csv.DictWriter(
            file, list(order([*RECORDS[0], "extra"])), lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(RECORDS)
    assert read_names(spark, tmp_path, "csv") == EXPECTED


def test_reads_top_level_json_array(spark, tmp_path):
    numeric_record = {"record_id": 99, "first_name": 0}
    (tmp_path / "records.json").write_text(
        json.dumps([*RECORDS, numeric_record], indent=2)
    )
    assert read_names(spark, tmp_path, "json-array") == EXPECTED + to_multiset(
        [(99, "0", None)]
    )


def test_csv_with_missing_column_raises_schema_mismatch(spark, tmp_path):
    (tmp_path / "records.csv").write_text(
        "record_id,received_at,record_type\n1,,patient\n"
    )
    with pytest.raises(SchemaMismatch, match="first_name"):
        read_names(spark, tmp_path, "csv")


def test_malformed_rows_are_reported_without_failing(spark, tmp_path):
    (tmp_path / "records.json").write_text(
        '{"record_id": 1}\n{"record_\n{"first_name": "x"}\n'
    )
    assert read_names(spark, tmp_path, "json") == to_multiset(
        [(1, None, None), (None, None, '{"record_'), (None, "x", '{"first_name":"x"}')]
    )


def test_reads_mixed_line_endings_across_and_within_csv_files(spark, tmp_path):
    header = "record_id,received_at,record_type,first_name"
    files = {
        "lf": f'{header}\n1,,patient,"a\r\nb"\n',
        "crlf": f"{header}\r\n2,,patient,c\r\n3,,patient,\r\n",
        "mixed": f'{header}\r\n4,,patient,d\n5,,patient,"e\nf"\r\n6,,patient,""\r\n7,,patient,g',
        "return": f'{header}\r\n8,,patient,"h\r"\r\n9,,patient,i\r\n',
        "other order": "first_name,record_type,received_at,record_id\r\nj,patient,,10\r\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    names = ["a\r\nb", "c", None, "d", "e\nf", "", "g", "h\r", "i", "j"]
    assert read_names(spark, tmp_path, "csv") == to_multiset(
        (n, v, None) for n, v in enumerate(names, 1)
    )


@pytest.mark.parametrize(
    "file_format, text",
    [
        (
            "csv",
            "record_id,received_at,record_type,first_name\n1,07/01/2016,patient,Ada\n",
        ),
        ("json", '{"record_id": 1, "received_at": "07/01/2016", "first_name": "Ada"}'),
    ],
)
def test_nonstandard_timestamp_does_not_drop_record(spark, tmp_path, file_format, text):
    (tmp_path / "records").write_text(text)
    assert read_names(spark, tmp_path, file_format) == to_multiset([(1, "Ada", None)])


def test_reads_large_csv_files_with_different_headers(spark, tmp_path):
    rng, expected = random.Random(0), []
    for file_index, line_end in enumerate(["\n", "\r\n"] * 2):
        columns = rng.sample(
            [*RECORDS[0], *map(str, range(40 * file_index))], 4 + 40 * file_index
        )
        with (tmp_path / f"{file_index}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, columns, lineterminator=line_end)
            writer.writeheader()
            for size in [20_000, *rng.choices(range(1, 9), k=2000)]:
                name = "".join(rng.choices([*NAMES, "\n\n", "record_id", "#"], k=size))
                writer.writerow({"record_id": len(expected), "first_name": name})
                expected.append((len(expected), name, None))
    assert read_names(spark, tmp_path, "csv") == to_multiset(expected)


def test_csv_row_with_wrong_field_count_is_marked_unreadable(spark, tmp_path):
    malformed_lines = ["2,,patient", "3,,patient,a,b", "4", '5,,"patient,open']
    lines = [
        "record_id,received_at,record_type,first_name",
        "",
        "1,,patient,Ada",
        *malformed_lines,
    ]
    (tmp_path / "records.csv").write_text("\n".join(lines))
    df = read_records(spark, str(tmp_path), "csv", ["first_name"])
    assert to_multiset(df, "unreadable") == to_multiset(zip([None, *malformed_lines]))
