"""Read a single byte range of a CSV file. Each line belongs to the range in which it begins."""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterator
from itertools import chain

from rollbook.sources.paths import resolve_arrow_path

# Error codes for unreadable files, most severe first.
READ_ERROR_CODES = INACCESSIBLE, BAD_ENCODING, BAD_QUOTES, OVERSIZED = (
    "inaccessible",
    "bad_encoding",
    "bad_quotes",
    "oversized",
)
# Files with a longer cell or line are rejected; the cause is almost always a stray quote or binary data.
LONGEST_CELL = 1 << 26

_READ_AHEAD_BYTES = 1 << 16
_LINE_END_PATTERN = re.compile(rb"[\r\n]")
# A quote starts a quoted cell only if it is the cell's first character.
_QUOTED_CELL_PATTERN = re.compile(rb'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*(?:"|\Z)')
_CELL_PATTERN = rb'(?:"[^"]*(?:""[^"]*)*(?:"|\Z))?[^,\r\n]*'
_RECORD_PATTERN = re.compile(rb"[\r\n]*%b(?:,%b)*" % (_CELL_PATTERN, _CELL_PATTERN))


class UnreadableFileError(Exception):
    """Raised when a file cannot be read. Its arguments are one of ``READ_ERROR_CODES`` and a human-readable cause."""


class ByteRange:
    def __init__(self, uri: str, size: int, start: int, stop: int):
        self.size = size
        self.start = start
        self.stop = stop
        filesystem, path = resolve_arrow_path(uri)
        try:
            self._file = filesystem.open_input_file(path)
        except (FileNotFoundError, PermissionError) as error:
            raise UnreadableFileError(
                INACCESSIBLE, f"it cannot be opened: {error}"
            ) from error

    def outcomes(self) -> Iterator[tuple[int, bool]]:
        """Yield (records ending in the range, ends inside quotes) for a start outside quotes, then for one inside."""
        _, data = self._bytes(self.start, self.stop)
        for prefix in (b"", b'"'):
            masked = _QUOTED_CELL_PATTERN.sub(b"_", prefix + data + b"\n")
            yield sum(map(bool, masked.splitlines())) - masked.endswith(
                b"_"
            ), masked.endswith(b"_")

    def header(self) -> list[str]:
        return next(filter(None, _iter_records(csv.reader(self._lines_from(0)))), [])

    def records(self, starts_open: bool) -> Iterator[list[str]]:
        """Yield the records that begin in the range, reading past its end if needed to complete the last one."""
        range_lines = self._lines(self.start, self.stop)
        if starts_open:
            continuation_reader = csv.reader(
                chain(
                    ['"'],
                    range_lines,
                    _raise_on_unclosed_quote() if self.stop == self.size else (),
                )
            )
            next(_iter_records(continuation_reader))
            range_lines = range_lines[continuation_reader.line_num - 1 :]
        reader = csv.reader(
            chain(range_lines, self._lines_from(self.stop), _raise_on_unclosed_quote())
        )
        records = _iter_records(reader)
        while reader.line_num < len(range_lines):
            if record := next(records):
                yield record

    def raw_records(self, starts_open: bool, ends_open: bool) -> bytes | None:
        """Return the raw bytes of ``records``, or None if a record is long enough to need line-by-line reading."""
        _, data = self._bytes(self.start, self.stop)
        if starts_open:
            data = data[_find_open_record_end(data) :]
            if not data:
                return None
        if ends_open:
            _, lookahead = self._bytes(
                self.stop, min(self.stop + _READ_AHEAD_BYTES, self.size)
            )
            if (end := _find_open_record_end(lookahead)) == len(lookahead):
                return None
            data += lookahead[:end]
        return data if len(data) <= LONGEST_CELL else None

    def raw_lines(self) -> list[bytes]:
        """Return the non-empty lines that begin in the range, without line terminators and ignoring quoting."""
        return list(filter(None, self._bytes(self.start, self.stop)[1].splitlines()))

    def _lines_from(self, start: int) -> Iterator[str]:
        for offset in range(start, self.size, _READ_AHEAD_BYTES):
            yield from self._lines(offset, min(offset + _READ_AHEAD_BYTES, self.size))

    def _lines(self, start: int, stop: int) -> list[str]:
        end, data = self._bytes(start, stop)
        try:
            return io.StringIO(data.decode("utf-8"), newline="").readlines()
        except UnicodeDecodeError as error:
            cause = f"byte 0x{data[error.start]:02X} at offset {end - len(data) + error.start} is not UTF-8"
            raise UnreadableFileError(BAD_ENCODING, cause) from error

    def _bytes(self, start: int, stop: int) -> tuple[int, bytes]:
        """Return the end offset and bytes of the lines that begin between ``start`` and ``stop``."""
        if start:
            data = self._file.read_at(stop - start + 1, start - 1)
            chunks = [
                (
                    data[line_end.end() :]
                    if (line_end := _LINE_END_PATTERN.search(data))
                    else b""
                )
            ]
        else:
            chunks = [self._file.read_at(stop, 0)]
        end = stop
        while chunks[-1][-1:] not in b"\r\n" and end < self.size:
            if end - stop > LONGEST_CELL:
                raise UnreadableFileError(
                    OVERSIZED,
                    f"the line around offset {stop} has over {LONGEST_CELL} bytes",
                )
            lookahead = self._file.read_at(min(_READ_AHEAD_BYTES, self.size - end), end)
            chunks.append(
                lookahead[: line_end.end()]
                if (line_end := _LINE_END_PATTERN.search(lookahead))
                else lookahead
            )
            end += len(chunks[-1])
        return end, b"".join(chunks).removeprefix(b"" if start else codecs.BOM_UTF8)


def first_record_width(records: bytes) -> int:
    """Return the number of cells in the first record."""
    return (
        _QUOTED_CELL_PATTERN.sub(b"", _RECORD_PATTERN.match(records)[0]).count(b",") + 1
    )


def _find_open_record_end(lines: bytes) -> int:
    """Return the current record's end offset when ``lines`` start inside quotes, or their length if it continues."""
    return _RECORD_PATTERN.match(b'"' + lines).end() - 1


def _iter_records(reader: Iterator[list[str]]) -> Iterator[list[str]]:
    csv.field_size_limit(LONGEST_CELL)
    try:
        yield from reader
    except csv.Error as error:
        raise UnreadableFileError(OVERSIZED, str(error)) from error


def _raise_on_unclosed_quote() -> Iterator[str]:
    """Raise when iterated. Chained after a file's last line, which the reader only reads past inside a quoted cell."""
    yield from ()
    raise UnreadableFileError(BAD_QUOTES, "a quoted cell is never closed")
