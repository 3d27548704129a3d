"""Test that CSV text is written and parsed in bulk rather than line by line. Malformed inputs are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from rollbook.plans.attendance.records import (
    ATTENDANCE_UPLOAD_COLUMNS,
    REQUIRED_COLUMNS,
)
from rollbook.scratch import materialize
from rollbook.sources import csv_files, text_files
from rollbook.sources.csv_blocks import parse_blocks
from rollbook.sources.csv_ranges import ByteRange
from rollbook.sources.listing import find_files
from tests.builders import collect_sorted
from tests.test_csv_files import to_csv_bytes, parsed

QUOTE_TEXTS = ['5" box', '"x"y"z', '""', '"a,""b"""', '"\r\n\n\r"']
CELL_TEXTS = [
    "",
    "007",
    " a ",
    "\\",
    "NULL",
    "\N{BYTE ORDER MARK}",
    "\N{FIRE}",
    *QUOTE_TEXTS,
]


def test_well_formed_files_are_parsed_in_bulk(tmp_path, monkeypatch):
    ranges = []
    for n, content in enumerate(
        [b'a,b\r\n1,"x\r\ny"\r\n', b"b\n2\n\n3", b"b,a\r4,5\r"]
    ):
        (path := tmp_path / f"{n}.csv").write_bytes(content)
        file_info = {
            "file_id": n,
            "name": path.name,
            "uri": path.as_uri(),
            "size": len(content),
            "stop": len(content),
        }
        ranges.append(
            file_info
            | {
                "start": 0,
                "starts_open": False,
                "ends_open": False,
                "records_before": 0,
            }
        )
    columns = {
        "file_id": pa.int64(),
        "row_idx": pa.int64(),
        "b": pa.string(),
        "file_name": pa.string(),
    }
    schema = pa.schema(columns | {"report": pa.struct({"records": pa.int64()})})
    monkeypatch.setattr(
        ByteRange, "records", lambda *_: pytest.fail("parsed line by line")
    )

    records, _ = csv_files._parse_range_batches(
        {"b": "b"}, schema, iter([pa.RecordBatch.from_pylist(ranges)])
    )

    actual = [
        (record["file_id"], record["row_idx"], record["b"])
        for record in records.to_pylist()
    ]
    assert actual == [(0, 1, "x\r\ny"), (1, 1, "2"), (1, 2, "3"), (2, 1, "4")]


def test_blocks_with_uniform_column_count_match_python_parser():
    rng, blocks = Random(0), []
    for _ in range(2_000):
        num_columns, line_ending = rng.randint(1, 4), rng.choice(
            ["\n", "\r", "\r\n", "\n\n"]
        )
        lines = [
            ",".join(rng.choices(CELL_TEXTS, k=num_columns))
            for _ in range(rng.randint(2, 5))
        ]
        blocks.append(
            (line_ending.join(lines) + rng.choice(["", line_ending])).encode()
        )
    assert [records.to_pylist() for records in parse_blocks(blocks)] == list(
        map(parsed, blocks)
    )


def test_random_blocks_match_python_parser_or_return_none():
    rng = Random(1)
    fragments = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\0",
        "a",
        "long enough to be searched in bulk",
    ]
    blocks = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))).encode()
        for _ in range(3_000)
    ]
    for block, records in zip(blocks, parse_blocks(blocks)):
        if records is not None:
            assert [*records.to_pylist(), ["probe"]] == parsed(
                block + b"\nprobe"
            ), block


@pytest.mark.parametrize(
    "odd",
    [
        b'a,b\n1,"open\n',
        b"a,b\n1\n",
        b"a,b\n1,\xe9\n",
        b'a,b\n1,"\xc3"\xa9\n',
        b"a,\0\n",
    ],
)
def test_parse_blocks_returns_none_only_for_malformed_blocks(odd):
    actual = parse_blocks([b"a,b\n", odd, b"c,d\n", odd, b'"e",f'])
    assert [records and records.to_pylist() for records in actual] == [
        [["a", "b"]],
        None,
        [["c", "d"]],
        None,
        [["e", "f"]],
    ]


def test_byte_range_split_inside_quoted_fields_returns_complete_records(tmp_path):
    content = to_csv_bytes([[n, f"from {n}\nto {n}"] for n in range(4)])
    (tmp_path / "1.csv").write_bytes(content)
    byte_range = ByteRange(
        (tmp_path / "1.csv").as_uri(),
        len(content),
        content.index(b"to 0"),
        content.index(b"to 2"),
    )
    assert (
        parsed(byte_range.raw_records(starts_open=True, ends_open=True))
        == parsed(content)[1:3]
    )


def test_attendance_csv_codegen_stays_under_jit_method_size_limit(own_session, capsys):
    session = own_session({"spark.sql.adaptive.enabled": "false"})
    flags = {
        name: f"has_{name}"
        for name in ATTENDANCE_UPLOAD_COLUMNS
        if name not in REQUIRED_COLUMNS
    }
    column_exprs = [f"string(id) AS {name}" for name in ATTENDANCE_UPLOAD_COLUMNS]
    records_df = materialize(
        session.range(3).selectExpr("id AS file_id", "id AS row_idx", *column_exprs)
    )
    layouts_df = materialize(
        session.range(3).selectExpr(
            "id AS file_id", *[f"id > 0 AS {flag}" for flag in flags.values()]
        )
    )
    joined_df = records_df.join(layouts_df, "file_id", "left").withColumn(
        "file", expr("file_id || '.csv'")
    )
    text_files.columns_to_csv_lines(
        joined_df,
        ATTENDANCE_UPLOAD_COLUMNS,
        {name: col(flag) for name, flag in flags.items()},
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_consecutive_lines_are_bundled_into_one_shuffle_row():
    lines = [
        {
            "file": f"{n // 500}.csv",
            "piece": 0,
            "place": n,
            "head": "h\n",
            "text": f"{n}\n",
        }
        for n in range(1_000)
    ]
    (bundles,) = text_files._bundle_lines(iter([pa.RecordBatch.from_pylist(lines)]))
    assert bundles.select(["file", "place"]).to_pydict() == {
        "file": ["0.csv", "1.csv"],
        "place": [0, 500],
    }


@pytest.mark.parametrize("shuffled", [False, True])
def test_lines_are_written_by_position_regardless_of_input_order(
    own_session, tmp_path, shuffled
):
    session = own_session({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(2)
    positions = [
        None,
        *sorted(rng.choices([-70_000, *range(-5, 40), 50_000, 50_001, 1 << 60], k=120)),
    ]
    texts = {pos: "" if pos in range(10, 25) else f"{pos}é\n" for pos in positions}
    texts[positions[-30]] = rng.randbytes(text_files.MAX_INLINE_BYTES).hex()
    files = {
        "long": positions,
        "short": positions[:80],
        "empty": [pos for pos in positions if not texts[pos]],
    }
    lines = [
        (file, "head\n", pos, texts[pos])
        for file, file_positions in files.items()
        for pos in file_positions
    ]
    if shuffled:
        rng.shuffle(lines)
    lines_df = session.createDataFrame(
        lines, "file STRING, head STRING, place BIGINT, text STRING"
    )

    text_files.write_named_files(lines_df, str(tmp_path / "out"))

    actual = {
        path.name: path.read_text("utf-8") for path in (tmp_path / "out").iterdir()
    }
    assert actual == {
        file: "head\n" + "".join(map(texts.get, file_positions))
        for file, file_positions in files.items()
    }


def test_find_files_skips_writer_staging_directories(spark, tmp_path):
    for name in (f".drafts-{'0' * 32}/1.csv", ".drafts-june/2.csv"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("a\n")
    assert collect_sorted(find_files(spark, str(tmp_path)).files, "name") == [
        (".drafts-june/2.csv",)
    ]
