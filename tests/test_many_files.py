"""Tests that small files are read and written in batches to avoid per-file overhead."""

import pyarrow as pa
from pyspark.sql.functions import col

from rollbook.plans.attendance import scripts
from rollbook.sources import csv_files, text_files
from rollbook.sources.listing import list_files
from rollbook.sources.text_lines import read_lines
from tests.builders import NOON, make_df, collect_sorted


def test_small_files_are_rendered_in_one_batch(tmp_path):
    lines = [
        {"file": f"{n // 2}.csv", "piece": 0, "head": "h\n", "text": f"{n}\n"}
        for n in range(200)
    ]
    (chunks,) = text_files._render_chunks(
        tmp_path.as_uri(), iter([pa.RecordBatch.from_pylist(lines)])
    )
    assert chunks["text"].to_pylist() == [
        f"{n}\n{n + 1}\n".encode() for n in range(0, 200, 2)
    ]


def test_batched_files_keep_their_own_headers_and_row_indexes(spark, tmp_path):
    for n in range(60):
        (tmp_path / f"{n}.csv").write_text(
            [f"a,b\n{n},x\ny\n", f"b\n{n}\n", "b,a\n"][n % 3]
        )
    expected = [
        row for n in range(0, 60, 3) for row in [(n, 1, str(n), "x"), (n, 2, "y", None)]
    ]
    expected += [(n, 1, None, str(n)) for n in range(1, 60, 3)]
    records = csv_files.read_csv_records(list_files(spark, str(tmp_path)), ["a", "b"])
    assert collect_sorted(records, "file_id", "row_idx", "a", "b") == sorted(expected)


def test_scripts_are_read_without_per_file_metadata_on_the_driver(spark, tmp_path):
    (tmp_path / "notes.sql").write_text("DELETE FROM attendance WHERE id IN (1);\n")
    for n in range(200):
        (tmp_path / f"backout_{n}.sql").write_text(
            f"-- Undoes {n}\nDELETE FROM attendance WHERE id IN ({n},900);\n"
        )
    statements_df = scripts.read_backout_scripts(spark, str(tmp_path))
    assert collect_sorted(statements_df) == [
        (n, 2, "attendance", "id", 2, n, 900) for n in range(200)
    ]
    assert len(statements_df.inputFiles()) < 10


def test_each_line_is_read_once_regardless_of_split_boundaries(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes('one\r\n"twö\n\nthree and more\rfour'.encode())
    lines = read_lines(list_files(spark, str(tmp_path)), range_bytes=2)
    assert collect_sorted(lines, "line") == [
        ('"twö',),
        ("four",),
        ("one",),
        ("three and more",),
    ]


def test_large_manifest_is_scanned_once_for_statements_and_counts(own_session):
    session = own_session({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = [(1, "attendance", n) for n in (1_000, 999, 998, 999)]
    manifest = make_df(
        session, "import_id BIGINT, table_name STRING, row_id BIGINT", entries
    )
    schema = "import_id BIGINT, file STRING, source_name STRING, imported_at TIMESTAMP, target STRING"
    runs = make_df(
        session,
        schema,
        [(n, f"backout_{n}.sql", f"{n}.csv", NOON, "club") for n in (1, 2)],
    )
    entries_read = session.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            entries_read.add(len(batch))
            yield batch

    lines = scripts.render_script_lines(
        runs, manifest.mapInArrow(count_rows, manifest.schema)
    )

    assert [text for *_, text in collect_sorted(lines, "file", "place", "text")] == [
        "DELETE FROM attendance WHERE id IN (998,999);\n",
        "DELETE FROM attendance WHERE id IN (1000);\n",
        "-- Type links: 0\n-- Attendance rows: 4\n-- Event instances: 0\n",
        "-- Type links: 0\n-- Attendance rows: 0\n-- Event instances: 0\n",
    ]
    assert entries_read.value == len(entries)


def test_csv_lines_use_per_file_headers_without_lambda_functions(spark, capsys):
    input_rows = [
        ("1.csv", 1, 'say "hi"', None, True),
        ("1.csv", 2, None, "x,\r", True),
        ("2.csv", 1, " 07", None, False),
    ]
    records = make_df(
        spark,
        "file STRING, row_idx BIGINT, a STRING, b STRING, has_b BOOLEAN",
        input_rows,
    )
    lines = text_files.columns_to_csv_lines(records, ["a", "b"], {"b": col("has_b")})
    assert collect_sorted(lines) == [
        ("1.csv", "a,b\r\n", 1, '"say ""hi""",\r\n'),
        ("1.csv", "a,b\r\n", 2, ',"x,\r"\r\n'),
        ("2.csv", "a\r\n", 1, " 07\r\n"),
    ]
    lines.explain("extended")
    assert "lambdafunction" not in capsys.readouterr().out
