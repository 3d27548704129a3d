"""Tests for CSV reading and writing. The malformed inputs are synthetic and exist to exercise the reader."""

import csv
import io
from functools import partial
from random import Random

import pytest

from rollbook.sources import csv_ranges
from rollbook.sources.csv_files import read_csv_records, read_uploads
from rollbook.sources.csv_ranges import ByteRange
from rollbook.sources.listing import list_files
from rollbook.sources.text_files import (
    MAX_INLINE_BYTES,
    write_csv_folder,
    write_named_csv_files,
)
from tests.builders import make_df, collect_sorted

EDGE_CASE_FRAGMENTS = [
    "a",
    "007",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "\0",
    "\N{FIRE}",
    chr(0xFFFF),
    "#",
]


def generate_edge_case_records(rng, count):
    return [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 4)))
            for _ in range(3)
        ]
        for _ in range(count)
    ]


def to_csv_bytes(records, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode()


def parsed(content):
    return [
        record
        for record in csv.reader(io.StringIO(content.decode(), newline=""))
        if record
    ]


@pytest.mark.parametrize("range_bytes", [3, 61, 10**6])
def test_records_match_python_csv_for_any_split_size(spark, tmp_path, range_bytes):
    rng, header = Random(0), [["a", "b", "c"]]
    files = {
        1: to_csv_bytes(header + generate_edge_case_records(rng, 80)),
        2: to_csv_bytes(
            header + generate_edge_case_records(rng, 80),
            lineterminator="\n",
            quoting=csv.QUOTE_ALL,
        ),
        3: to_csv_bytes(header + [["long", 'line,"\n\n' * 60, "end"]] * 2).rstrip(),
        4: b"a,b,c\n"
        + b'5" box,"x"y"z,\n\n\r\n1,2" and "3,"two\nlines" after" it\n""\nshort\n1,2,3,4,5\n'
        * 5,
        5: b"\r" * 70
        + to_csv_bytes(
            [["two\nlines", "b"], *generate_edge_case_records(rng, 80)],
            lineterminator="\r",
        ),
    }
    for file_id, content in files.items():
        (tmp_path / f"{file_id}.csv").write_bytes(content)

    records = read_csv_records(
        list_files(spark, str(tmp_path)),
        [],
        whole_records=True,
        range_bytes=range_bytes,
    )

    assert collect_sorted(records.select("file_id", "header").distinct()) == [
        (n, parsed(files[n])[0]) for n in files
    ]
    actual = collect_sorted(records, "file_id", "row_idx", "cells")
    assert actual == [
        (n, *record)
        for n, content in files.items()
        for record in enumerate(parsed(content)[1:], 1)
    ]


def test_columns_are_mapped_by_each_files_header(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        "\N{BYTE ORDER MARK}org_id,name\r\n007, padded \r\n8\r\n".encode()
    )
    (tmp_path / "2.csv").write_bytes(
        b"extra,name,Org_Id,name,Member\n1,first,2,last,\n"
    )
    records = read_uploads(
        spark, str(tmp_path), ["org_id", "name", "user_id"], {"user_id": "Member"}
    ).records
    assert collect_sorted(
        records, "file_id", "row_idx", "org_id", "name", "user_id"
    ) == [
        (1, 1, "007", " padded ", None),
        (1, 2, "8", None, None),
        (2, 1, None, "last", ""),
    ]


def test_long_field_is_not_truncated(spark, tmp_path):
    notes = 'said "go", ' * 50_000
    (tmp_path / "north + south 100%.csv").write_bytes(
        to_csv_bytes([["notes"], [notes]])
    )
    records = read_uploads(spark, str(tmp_path), ["notes"]).records
    assert collect_sorted(records, "file_name", "notes", "file_id >= 0") == [
        ("north + south 100%.csv", notes, True)
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b'a\n"open\nmore\n', "never closed"),
        ("a\nMöbius\n".encode("cp1252"), "not UTF-8"),
    ],
)
def test_malformed_file_raises_error(spark, tmp_path, content, complaint):
    (tmp_path / "1.csv").write_bytes(content)
    with pytest.raises(Exception, match=f"1.csv cannot be read: .*{complaint}"):
        read_csv_records(list_files(spark, str(tmp_path)), ["a"]).collect()


@pytest.mark.parametrize("range_bytes", [7, 10**6])
def test_unreadable_upload_yields_no_records_and_does_not_affect_other_files(
    spark, tmp_path, range_bytes
):
    valid = b"a\n" + b"record\n" * 9
    files = [
        valid,
        valid + b'"open\n' + valid,
        valid + b"M\xf6bius\n" + valid,
        b'a\n"open\n' + valid + b"\xe9",
        b"",
    ]
    for file_id, content in enumerate(files):
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    records, sources = read_uploads(
        spark, str(tmp_path), ["a"], range_bytes=range_bytes
    )
    assert collect_sorted(records, "file_id", "row_idx") == [
        (0, row_idx) for row_idx in range(1, 10)
    ]
    assert collect_sorted(
        sources, "file_id", "header", "record_count", "problem", "cause"
    ) == [
        (0, ["a"], 9, None, None),
        (1, None, None, "bad_quotes", "a quoted cell is never closed"),
        (2, None, None, "bad_encoding", "byte 0xF6 at offset 66 is not UTF-8"),
        (3, None, None, "bad_encoding", "byte 0xE9 at offset 73 is not UTF-8"),
        (4, [], 0, None, None),
    ]


def test_byte_range_quote_states_match_python_csv(tmp_path):
    rng, path = Random(0), tmp_path / "range.csv"
    for _ in range(1_000):
        text = "".join(
            rng.choices(['"', '"', ",", "\n", "\r", "_"], k=rng.randint(1, 12))
        )
        path.write_bytes(text.encode())
        cases = [parsed(f"{prefix}{text}\nprobe".encode()) for prefix in ("", '"')]
        outcomes = ByteRange(path.as_uri(), len(text), 0, len(text)).outcomes()
        assert list(outcomes) == [
            (len(records) - 1, records[-1] != ["probe"]) for records in cases
        ], text


@pytest.mark.parametrize(
    "content",
    [b"x" * 200_000, b'"' + b"x\n" * 1_000 + b'"', None],
    ids=["line", "cell", "gone"],
)
def test_byte_range_raises_on_oversized_or_inaccessible_input(
    tmp_path, monkeypatch, request, content
):
    request.addfinalizer(partial(csv.field_size_limit, csv.field_size_limit()))
    monkeypatch.setattr(csv_ranges, "LONGEST_CELL", 1_000)
    if content:
        (tmp_path / "1.csv").write_bytes(content)
    with pytest.raises(
        csv_ranges.UnreadableFileError, match="oversized" if content else "inaccessible"
    ):
        list(
            ByteRange(
                (tmp_path / "1.csv").as_uri(), len(content or b""), 0, 10
            ).records(starts_open=False)
        )


def test_file_listing_is_naturally_sorted_and_deduplicated(spark, tmp_path):
    names = [
        "09.csv",
        "9.csv",
        "10.csv",
        f"{10**30}.csv",
        "extra.csv",
        "week 2/deep/b.csv",
        "week 11/a.csv",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("a\n")
    listing = list_files(
        spark, [str(tmp_path / "week 2"), str(tmp_path), str(tmp_path / "*9.csv")]
    )
    assert collect_sorted(listing.files, "file_id", "name") == list(enumerate(names, 1))


def test_missing_uploads_raise_file_not_found(spark, tmp_path):
    for path in (tmp_path, tmp_path / "typo.csv", tmp_path / "*.csv"):
        with pytest.raises(FileNotFoundError):
            read_uploads(spark, str(path), ["a"])


def test_non_marker_files_are_read_and_numbered_in_path_order(spark, tmp_path):
    contents = {
        "a/7.csv": b"a\n1\n",
        "a/header only.csv": b"a\n",
        "b/7.csv": b"a\r2\r3\r",
        "b/_june.csv": b"a\n4",
    }
    for name, content in (
        contents | {"b/nothing": b"", "b/_SUCCESS": b"", "b/.7.csv.crc": b"\xff"}
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    records, sources = read_uploads(
        spark, [str(tmp_path / "b"), str(tmp_path / "a" / "*.csv")], ["a"]
    )
    assert collect_sorted(sources, "file_id", "source_name") == list(
        enumerate([*contents, "b/nothing"], 1)
    )
    assert collect_sorted(records, "file_id", "row_idx", "a") == [
        (1, 1, "1"),
        (3, 1, "2"),
        (3, 2, "3"),
        (4, 1, "4"),
    ]


def test_writes_one_file_per_name_regardless_of_size_or_row_index_gaps(spark, tmp_path):
    header = ["a", "b,", "c"]
    records = (
        generate_edge_case_records(Random(1), 25)
        + [["x" * (MAX_INLINE_BYTES // 3)]] * 8
    )
    lines = [
        ("long", 1 + n % 11 + n // 11 * 1_000_000, header, record)
        for n, record in enumerate(records)
    ]
    lines.append(("sub/short", 1, ["x", "y"], [None, "1"]))
    schema = "name STRING, row_idx BIGINT, header ARRAY<STRING>, cells ARRAY<STRING>"
    folder = tmp_path / "out put"

    write_named_csv_files(make_df(spark, schema, lines[::-1]), str(folder))

    actual = {
        str(path.relative_to(folder)): parsed(path.read_bytes())
        for path in folder.rglob("*")
        if path.is_file()
    }
    assert actual == {
        "long.csv": [header, *records],
        "sub/short.csv": [["x", "y"], ["", "1"]],
    }
    with pytest.raises(FileExistsError):
        write_named_csv_files(make_df(spark, schema, lines), str(folder))


def test_write_csv_folder_preserves_whitespace_quotes_and_backslashes(spark, tmp_path):
    write_csv_folder(
        make_df(spark, "a STRING, b STRING", [(' say "hi" \\', "x\r\ny")]).coalesce(1),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert parsed(part_file.read_bytes()) == [["a", "b"], [' say "hi" \\', "x\r\ny"]]
