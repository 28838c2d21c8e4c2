"""Tests for importing a CSV export. All files here, including corrupted ones, are synthetic."""

import re
from collections import defaultdict

import pyarrow.parquet as pq

from clinilake import Warehouse, loading
from clinilake.schema import STORED_TABLES, TABLES
from tests.support.comparing import assert_same_rows, to_tuples

MEDICATION_CSV_HEADER = "medication_id,medication_name,current_price"


def split_csv_records(text: str | None) -> list[str]:
    records, pending = [], None
    *terminated_lines, last_line = (text or "").split("\n")
    for line in terminated_lines:
        pending = line if pending is None else f"{pending}\n{line}"
        if pending.count('"') % 2 == 0:
            records.append(pending.removesuffix("\r"))
            pending = None
    return list(
        filter(
            None,
            [*records, last_line if pending is None else f"{pending}\n{last_line}"],
        )
    )


def parse_csv_fields(record: str) -> list | None:
    fields = []
    for part in record.split(","):
        fields.append(
            f"{fields.pop()},{part}" if fields and fields[-1].count('"') % 2 else part
        )
    quoted = [field for field in fields if '"' in field]
    if any(
        f[0] != '"' or f[1:][-1:] != '"' or '"' in f[1:-1].replace('""', "")
        for f in quoted
    ):
        return None
    return [
        field[1:-1].replace('""', '"') if '"' in field else field or None
        for field in fields
    ]


def as_text(value: str | None, kind: str) -> str | None:
    """Return the normalized string for a value of type ``kind``; raise ``KeyError`` if invalid."""
    if value is None or kind == "string":
        return value
    if kind == "boolean":
        return {"t": "true", "true": "true", "f": "false", "false": "false"}[
            value.lower()
        ]
    limit = 2**63 if kind == "bigint" else 2**31
    if (
        kind != "time"
        and re.fullmatch("[+-]?[0-9]+", value)
        and -limit <= int(value) < limit
    ):
        return str(int(value))
    time_match = re.fullmatch(r"(\d\d):(\d\d):(\d\d)[+-](\d\d)", value, re.ASCII)
    if (
        kind == "time"
        and time_match
        and all(map(str.__le__, time_match.groups(), ("23", "59", "59", "15")))
    ):
        return value
    raise KeyError(value)


def reference_csv_import(folder: str) -> list[tuple]:
    rows = []
    for file_id, name, text in to_tuples(
        pq.read_table(f"{folder}/export_file.parquet")
    ):
        records, columns = split_csv_records(text), (
            TABLES[name].columns if name in TABLES else {}
        )
        if not records or parse_csv_fields(records[0]) != list(columns):
            rows += [(name, "bad_file", None, file_id, record) for record in records]
            continue
        for record in records[1:]:
            fields = parse_csv_fields(record) or []
            try:
                values = list(map(as_text, fields, columns.values()))
            except KeyError:
                values = [None]
            if len(fields) != len(columns):
                rows.append((name, "malformed", None, file_id, record))
            elif values[0] is None:
                rows.append((name, "bad_value", None, file_id, record))
            else:
                rows.append((name, "loaded", values, None, None))
    return rows


def test_import_loads_or_rejects_each_record_and_overwrites_on_rerun(
    spark, warehouse, tmp_path
):
    valid_records = {
        '+01,"a,""b""\r\n",': ("1", 'a,"b"\r\n', None),
        '"1","","-5"': ("1", "", "-5"),
        "2, NULL\\,2147483647": ("2", " NULL\\", "2147483647"),
    }
    invalid_records = {
        ",a,1": "bad_value",
        '3,a,""': "bad_value",
        "3,a,2147483648": "bad_value",
        "3,a": "malformed",
        '3,a"b",1': "malformed",
        '3,"cut\n': "malformed",
    }
    files = [
        (
            1,
            "medication",
            "\r\n\n".join([MEDICATION_CSV_HEADER, *valid_records, *invalid_records]),
        ),
        (2, "Medication", MEDICATION_CSV_HEADER),
        (3, "medication", "4,a,1\n"),
        (4, None, None),
    ]
    previous_source = warehouse(
        export_file=[(1, "medication", f"{MEDICATION_CSV_HEADER}\n9,,")]
    )
    loading.import_warehouse(spark, previous_source, tmp_path)
    assert_same_rows(
        loading.import_warehouse(spark, warehouse(export_file=files), tmp_path),
        [
            *[
                ("medication", "loaded", values, None, None)
                for values in valid_records.values()
            ],
            *[
                ("medication", outcome, None, 1, record)
                for record, outcome in invalid_records.items()
            ],
            ("Medication", "bad_file", None, 2, MEDICATION_CSV_HEADER),
            ("medication", "bad_file", None, 3, "4,a,1"),
        ],
    )
    assert Warehouse(spark, tmp_path).verify(TABLES)["medication"].count() == 3


def test_diff_lists_each_changed_column_once(spark, warehouse):
    exported = ["1,a,01", "2,,5", "3,a,1", "3,A,1", "3,a,", "4,a,x", "5,a,1", "5,b,1"]
    source = warehouse(
        export_file=[(1, "medication", "\n".join([MEDICATION_CSV_HEADER, *exported]))],
        medication=[(1, "a", 1), (2, "", 5), (3, "a", 1), (4, "a", 1)],
    )
    assert_same_rows(
        loading.changes_since_export(spark, source),
        [
            ("medication", 2, "changed", ["medication_name"], 1),
            ("medication", 3, "changed", ["medication_name", "current_price"], 3),
            ("medication", 4, "stored_only", [], 0),
            ("medication", 5, "export_only", [], 2),
        ],
    )


def test_diff_returns_one_row_per_duplicate_or_null_stored_key(spark, warehouse):
    duplicates = [
        (1, "a", 1),
        (1, "a", 1),
        (2, "a", 1),
        (2, "a", None),
        (3, "a", 1),
        (3, "a", 1),
    ]
    source = warehouse(
        export_file=[
            (
                1,
                "medication",
                "\n".join([MEDICATION_CSV_HEADER, "1,a,1", "2,a,1", "4,,", ",a,1"]),
            )
        ],
        medication=[*duplicates, (4, None, None), (None, "a", 1), (None, "b", 1)],
    )
    assert_same_rows(
        loading.changes_since_export(spark, source),
        [
            ("medication", 2, "changed", ["current_price"], 1),
            ("medication", 3, "stored_only", [], 0),
            ("medication", None, "stored_only", ["medication_name"], 0),
        ],
    )


def test_diff_is_empty_for_empty_warehouse_and_export(spark, empty):
    assert loading.changes_since_export(spark, empty).collect() == []


def test_sample_import_and_diff_match_reference_implementation(spark, sample):
    expected_rows = reference_csv_import(sample)
    assert_same_rows(loading.import_warehouse(spark, sample), expected_rows)

    exported_by_key = defaultdict(list)
    expected_changes = []
    for name, outcome, values, *_ in expected_rows:
        if outcome == "loaded" and name in STORED_TABLES:
            exported_by_key[name, int(values[0])].append(values)
    for name in STORED_TABLES:
        for row in to_tuples(pq.read_table(f"{sample}/{name}.parquet")):
            stored_values = [
                value if isinstance(value, str | None) else str(value).lower()
                for value in row
            ]
            versions = exported_by_key.pop((name, row[0]), [])
            columns = zip(TABLES[name].columns, stored_values, *versions)
            changed_columns = [
                column for column, *values in columns if len(set(values)) > 1
            ]
            if changed_columns or not versions:
                change_type = "changed" if changed_columns else "stored_only"
                expected_changes.append(
                    (name, row[0], change_type, changed_columns, len(versions))
                )
    expected_changes += [
        (*key, "export_only", [], len(rows)) for key, rows in exported_by_key.items()
    ]
    assert_same_rows(loading.changes_since_export(spark, sample), expected_changes)
