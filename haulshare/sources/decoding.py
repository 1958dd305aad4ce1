"""Decode workbooks into rows of string cells inside Spark tasks.

This is the only step that Spark cannot express natively. It only extracts cells: header resolution, casting and
validation are left to DataFrame operators. Archives are read by byte range and rows are streamed as they are parsed, so
task memory does not grow with workbook or sheet size. Records that a task cannot finalize on its own are flagged
``is_open`` for ``workbooks.finalize_records``.
"""

import hashlib
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import cached_property
from itertools import batched, groupby
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

from haulshare.session import register_module_by_value
from haulshare.sources.loose_files import FILE_CHANGED_ERROR, open_file
from haulshare.sources.sheet_blocks import parse_plain_rows

register_module_by_value(__name__)

# One record per data row, plus a trailer record with a null row_no that ends each sheet or file and reports any error.
# Only the trailer has the sheet's headers; data rows carry their hash, the layout_id. A record with a string_no holds
# an uncached shared string, and string_nos maps the columns of a row or header to the uncached strings they reference.
RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "role": pa.string(),
        "sheet_name": pa.string(),
        "row_no": pa.int64(),
        "layout_id": pa.string(),
        "headers": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "string_nos": pa.map_(pa.int32(), pa.int64()),
        "is_open": pa.bool_(),
        "string_no": pa.int64(),
        "problem": pa.string(),
    }
)

_BATCH_ROWS = 5_000
_READ_BYTES = 1 << 20
_PARSED_BYTES = 1 << 14
# Below this size, parsing a sheet is faster than setting up the block reader.
_LARGE_SHEET_BYTES = 1 << 15
# Python's per-string memory overhead in bytes, excluding the characters.
_STRING_OVERHEAD = 64
_INT_MAX = 2**31 - 1
_ESCAPED_CHARACTER = re.compile(r"_x((?i:00[0-9a-f]{2}|fff[ef]))_")
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cells = list[str | None]


class _Record(NamedTuple):
    sheet_name: str | None = None
    row_no: int | None = None
    layout_id: str | None = None
    headers: Cells | None = None
    cells: Cells | None = None
    string_nos: list[tuple[int, int]] | None = None
    is_open: bool = False
    string_no: int | None = None
    problem: str | None = None


class _RowBlock(NamedTuple):
    """A block of data rows from one sheet, with all shared strings resolved."""

    sheet_name: str
    layout_id: str
    row_nos: pa.Array
    cells: pa.ListArray

    def as_records(self, file_path: str, role: str) -> pa.RecordBatch:
        constants = (
            file_path,
            role,
            *_Record(self.sheet_name, layout_id=self.layout_id),
        )
        columns = {
            field.name: pa.repeat(pa.scalar(value, field.type), len(self.cells))
            for field, value in zip(RECORD_SCHEMA, constants, strict=True)
        }
        return pa.record_batch(
            columns | {"row_no": self.row_nos, "cells": self.cells}, RECORD_SCHEMA
        )


class _TransientStorageError(Exception):
    """A retryable read failure. It does not indicate a corrupt workbook, so it fails the task and Spark retries."""


class _RangedFile(io.RawIOBase):
    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable
        self.readable = file.readable

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self.file.readinto(buffer) if self.tell() < self.file.size() else 0
        except OSError as error:
            raise _TransientStorageError(str(error)) from error


def plan_parts(
    part_bytes: int, location: str, size_bytes: int, only_sheet: str | None
) -> list[list[str] | None]:
    """Group a workbook's sheets into one part per task: a single large sheet, or small sheets up to ``part_bytes``.

    A part of None means all sheets. A corrupt workbook is also planned that way, so that its task reports the error.
    """
    if only_sheet is not None or size_bytes <= part_bytes:
        return [None]
    try:
        with _open_archive({"location": location, "size_bytes": size_bytes}) as archive:
            sheets = _read_workbook_index(archive)[0]
            sizes = {
                entry.filename: entry.compress_size for entry in archive.infolist()
            }
    except _CORRUPTION_ERRORS:
        return [None]
    parts, remaining_bytes = [], 0
    for name, member in sheets.items():
        if not parts or sizes.get(member, 0) > remaining_bytes:
            parts, remaining_bytes = [*parts, []], part_bytes
        parts[-1].append(name)
        remaining_bytes -= sizes.get(member, 0)
    return parts if len(parts) > 1 else [None]


def decode_workbooks(
    held_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode workbook parts into records for ``mapInArrow``, caching up to ``held_bytes`` of shared strings per task.

    Each part has ``file_path``, ``role`` and ``only_sheet``, plus either the full ``content`` or a ``location`` with
    ``size_bytes``, ``sheets`` and ``part_no``.
    """
    parts = (
        part
        for batch in batches
        for row in range(len(batch))
        for part in batch.slice(row, 1).to_pylist()
    )
    decoded = (
        (part["file_path"], part["role"], item)
        for part in parts
        for item in _records(part, held_bytes)
    )
    for is_record, items in groupby(decoded, lambda item: isinstance(item[2], _Record)):
        if is_record:
            for chunk in batched(
                ((path, role, *record) for path, role, record in items), _BATCH_ROWS
            ):
                yield pa.record_batch(list(zip(*chunk, strict=True)), RECORD_SCHEMA)
        else:
            yield from (block.as_records(path, role) for path, role, block in items)


@contextmanager
def _open_archive(part: dict) -> Iterator[zipfile.ZipFile]:
    if "content" in part:
        yield zipfile.ZipFile(io.BytesIO(part["content"]))
        return
    with open_file(part["location"]) as file:
        if file.size() != part["size_bytes"]:
            raise OSError(FILE_CHANGED_ERROR)
        yield zipfile.ZipFile(io.BufferedReader(_RangedFile(file), _READ_BYTES))


def _records(part: dict, held_bytes: int) -> Iterator[_Record | _RowBlock]:
    only_sheet = part["only_sheet"]
    may_have_output = part.get("sheets") is not None
    try:
        with _open_archive(part) as archive:
            sheets, shared_strings = _read_workbook_index(archive)
            if only_sheet not in (None, *sheets) or not sheets:
                raise ValueError(
                    f"it has no sheet named {only_sheet}"
                    if only_sheet
                    else "it has no sheets"
                )
            reader = _SheetReader(part["file_path"], shared_strings, held_bytes)
            if not part.get("part_no"):
                for string_no, text in enumerate(
                    shared_strings, start=len(reader.strings)
                ):
                    may_have_output = True
                    yield _Record(cells=[text], is_open=True, string_no=string_no)
            for name in [only_sheet] if only_sheet else part.get("sheets") or sheets:
                yield from reader.records(name, archive, sheets[name])
    except _CORRUPTION_ERRORS as error:
        yield _Record(is_open=may_have_output, problem=f"unreadable workbook: {error}")


def _read_workbook_index(
    archive: zipfile.ZipFile,
) -> tuple[dict[str, str | None], Iterator[str]]:
    """Return a mapping of sheet names to archive members, and a lazy iterator over the shared strings."""
    members, shared_strings = {}, iter(())
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        members[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = (
                _extract_rich_text(item)
                for item in _iter_children(archive, member)
                if _local_name(item) == "si"
            )
    sheets = {}
    for sheet in _iter_children(archive, "xl/workbook.xml", "sheets"):
        relationship_id = next(
            (value for name, value in sheet.items() if name.endswith("}id")), None
        )
        sheets[sheet.attrib["name"]] = members.get(relationship_id)
    return sheets, shared_strings


class _SheetReader:
    """Reads a workbook's sheets, caching the first shared strings. Common strings appear early, so they are cached."""

    def __init__(
        self, file_path: str, shared_strings: Iterator[str], held_bytes: int
    ) -> None:
        self.file_path = file_path
        self.strings = []
        self.has_all_strings = True
        self._columns = {"": 0}
        for text in shared_strings:
            self.strings.append(text)
            if (held_bytes := held_bytes - len(text) - _STRING_OVERHEAD) < 0:
                self.has_all_strings = False
                break

    def records(
        self, name: str, archive: zipfile.ZipFile, member: str | None
    ) -> Iterator[_Record | _RowBlock]:
        """Yield a sheet's data rows, then its trailer, which is ``is_open`` if parsing fails after rows were emitted.

        Large sheets are read in blocks for as long as ``parse_plain_rows`` can handle them. The XML parser is the
        fallback for the remaining rows, and it alone decides whether a sheet is corrupt.
        """
        headers, last_row = [], 0
        with suppress(*_CORRUPTION_ERRORS):
            if archive.getinfo(member).file_size >= _LARGE_SHEET_BYTES:
                with archive.open(member) as sheet:
                    for row_nos, cells in parse_plain_rows(
                        sheet, self._string_array, self._content
                    ):
                        last_row = int(row_nos[-1])
                        if row_nos[0] == 1:
                            headers, row_nos, cells = (
                                cells[0].as_py(),
                                row_nos[1:],
                                cells[1:],
                            )
                        yield _RowBlock(
                            name, _layout_id(headers), pa.array(row_nos), cells
                        )
                yield _Record(name, None, _layout_id(headers), headers)
                return
        yield from self._parsed_records(
            name, _iter_children(archive, member, "sheetData"), last_row
        )

    @cached_property
    def _string_array(self) -> pa.Array:
        return pa.array(self.strings, pa.string())

    def _parsed_records(
        self, name: str, rows: Iterator[Element], last_row: int
    ) -> Iterator[_Record]:
        """Yield records like ``records``, skipping the data rows up to ``last_row``, which were already emitted."""
        headers = []
        header_string_nos = None
        layout_id = _layout_id([])
        has_emitted = last_row > 0
        try:
            for chunk in batched(self._rows(rows), _BATCH_ROWS):
                has_emitted = True
                for row_no, cells, string_nos in chunk:
                    if row_no == 1:
                        headers, header_string_nos = cells, string_nos
                        layout_id = _layout_id(
                            [self.file_path, cells, string_nos] if string_nos else cells
                        )
                    elif row_no > last_row:
                        yield _Record(
                            name,
                            row_no,
                            layout_id,
                            None,
                            cells,
                            string_nos,
                            bool(string_nos),
                        )
        except _CORRUPTION_ERRORS as error:
            yield _Record(
                name, is_open=has_emitted, problem=f"broken sheet {name}: {error}"
            )
        else:
            yield _Record(
                name,
                None,
                layout_id,
                headers,
                None,
                header_string_nos,
                bool(header_string_nos),
            )

    def _rows(
        self, rows: Iterator[Element]
    ) -> Iterator[tuple[int, Cells, list[tuple[int, int]] | None]]:
        """Yield the row number, cells and unresolved shared string references of each non-empty row."""
        row_no = 0
        for row in rows:
            prev_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            if not prev_row_no < row_no <= _INT_MAX:
                raise ValueError(f"row {row_no} follows row {prev_row_no}")
            values, string_nos, column = {}, {}, 0
            for cell in row:
                column = self._column(cell.get("r", "")) or column + 1
                content = self._content(cell)
                if isinstance(content, int):
                    values[column], string_nos[column - 1] = None, content
                elif content:
                    values[column] = content
            if values:
                yield row_no, list(map(values.get, range(1, max(values) + 1))), list(
                    string_nos.items()
                ) or None

    def _column(self, cell_address: str) -> int:
        letters = cell_address.rstrip("0123456789")
        if letters not in self._columns:
            if not re.fullmatch("[A-Z]{1,3}", letters):
                raise ValueError(f"{cell_address} is no cell address")
            self._columns[letters] = (
                26 * self._column(letters[:-1]) + ord(letters[-1]) - ord("A") + 1
            )
        return self._columns[letters]

    def _content(self, cell: Element) -> str | int | None:
        """Return a cell's text, or its shared string index if that string is not cached."""
        for child in cell:
            tag, cell_type = _local_name(child), cell.get("t")
            if tag == "is":
                return _extract_rich_text(child)
            if tag == "v" and child.text:
                if cell_type == "s":
                    return self._shared_string(int(child.text))
                return (
                    ("TRUE" if child.text in ("1", "true") else "FALSE")
                    if cell_type == "b"
                    else child.text
                )
        return None

    def _shared_string(self, string_no: int) -> str | int:
        if (
            not 0
            <= string_no
            < (len(self.strings) if self.has_all_strings else _INT_MAX)
        ):
            raise ValueError(f"there is no shared string {string_no}")
        return self.strings[string_no] if string_no < len(self.strings) else string_no


def _layout_id(header: object) -> str:
    return hashlib.blake2b(repr(header).encode(), digest_size=12).hexdigest()


def _iter_children(
    archive: zipfile.ZipFile, member: str | None, parent_tag: str | None = None
) -> Iterator[Element]:
    """Stream the children of a member's XML root or its ``parent_tag`` child, detaching each once fully parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)

    def pop_children(stop: int | None) -> list[Element]:
        parent = document.find(f"*/{{*}}{parent_tag}" if parent_tag else "*")
        if parent is None:
            return []
        children = parent[:stop]
        del parent[:stop]
        return children

    with archive.open(member) as stream:
        while chunk := stream.read(_PARSED_BYTES):
            parser.feed(chunk)
            yield from pop_children(-1)
    parser.close()
    yield from pop_children(None)


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _extract_rich_text(element: Element) -> str:
    """Concatenate the text of all rich text runs, excluding phonetic hints."""
    text = ""
    for child in element:
        if (tag := _local_name(child)) == "t":
            text += child.text or ""
        elif tag != "rPh":
            text += "".join(
                node.text or "" for node in child.iter() if _local_name(node) == "t"
            )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
