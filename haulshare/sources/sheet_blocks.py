"""Fast-path parser that reads a large worksheet in blocks of rows, without building an XML element per cell.

Spreadsheet applications write nearly all rows in a few plain formats. Each block is validated against these, then cell
text is extracted by tag offset. Any other markup raises ``ValueError`` so the caller can fall back to the XML parser.
"""

import re
from collections.abc import Callable, Iterator
from typing import IO
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulshare.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 1 << 19

_PRESERVE_SPACE_TAG = '<t xml:space="preserve">'
_TEXT = r"[^<\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]*"
_VALUE = f"<v>{_TEXT}</v>|<is>(?:<t>|{_PRESERVE_SPACE_TAG}){_TEXT}</t></is>"
_CELL = rf'<c(?: r="[A-Z]{{1,3}}\d+")?(?: s="\d+")?(?: t="[a-zA-Z]+")?(?:/>|>(?:{_VALUE})?</c>)'
_ROW_ATTRIBUTES = "spans s customFormat ht hidden customHeight outlineLevel collapsed thickTop thickBot x14ac:dyDescent"
_ROW_START = r'<row(?: r="[1-9]\d{0,6}")?' + "".join(
    rf'(?: {name}="[\w.:]*")?' for name in _ROW_ATTRIBUTES.split()
)
_PLAIN_ROWS = rf"\A(?:{_ROW_START}(?:/>|>(?:{_CELL})*</row>))*\z"
_PLAIN_HEAD = re.compile(
    rb'(?:\xEF\xBB\xBF)?(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?(?: standalone="\w+")?\?>)?'
    rb"\s*(<worksheet[^<]*)(?:<[^!?<][^<]*)*"
)
# Sparse rows use far more memory as dense lists than as XML.
_MAX_CELLS_PER_BYTE = 8

ReadCell = Callable[[ElementTree.Element], str | int | None]


def parse_plain_rows(
    sheet: IO[bytes], shared_strings: pa.Array, read_cell: ReadCell
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Yield the row numbers and cells of the non-empty rows in each block.

    ``shared_strings`` holds the available shared strings. ``read_cell`` is called for the few cells that need decoding.
    """
    last_row_no = 0
    for block in _iter_row_blocks(sheet):
        data = np.frombuffer(block, np.uint8)
        tag_offsets = np.flatnonzero(data == ord("<"))
        tag_initials = data[tag_offsets + 1]
        is_row = tag_initials == ord("r")
        is_cell = tag_initials == ord("c")
        row_nos = _parse_row_numbers(data, tag_offsets[is_row], last_row_no)
        last_row_no = row_nos[-1]
        row_indices = np.cumsum(is_row)[is_cell] - 1
        value_indices = np.flatnonzero(
            (tag_initials == ord("v")) | (tag_initials == ord("t"))
        )
        if not len(value_indices):
            continue
        texts = _extract_cell_texts(
            block,
            tag_offsets[value_indices],
            tag_offsets[value_indices + 1],
            shared_strings,
            read_cell,
        )
        has_text = pc.binary_length(texts).to_numpy() > 0
        if has_text.any():
            cell_indices = np.cumsum(is_cell)[value_indices[has_text]] - 1
            column_nos = _columns(data, tag_offsets[is_cell], row_indices)
            yield _assemble_rows(
                row_nos[row_indices[cell_indices]],
                column_nos[cell_indices],
                texts.filter(has_text),
                len(block),
            )


def _require_plain(is_plain: object) -> None:
    if not is_plain:
        raise ValueError("the sheet needs the XML parser")


def _iter_row_blocks(sheet: IO[bytes]) -> Iterator[bytes]:
    """Yield blocks of complete, plain-format rows. The surrounding markup is validated with the XML parser."""
    head, start_tag, buffer = sheet.read(BLOCK_BYTES).partition(b"<sheetData>")
    head_match = _PLAIN_HEAD.fullmatch(head)
    _require_plain(start_tag and head_match and b"sheetData" not in head)
    ElementTree.fromstring(head + b"</worksheet>")
    end_tag = b""
    while not end_tag:
        block, end_tag, tail = buffer.partition(b"</sheetData>")
        if not end_tag:
            boundary = block.rindex(b"</row>") + len(b"</row>")
            block, buffer = block[:boundary], block[boundary:] + sheet.read(BLOCK_BYTES)
        _require_plain(b" xmlns:x14ac=" in head_match[1] or b" x14ac:" not in block)
        _require_plain(
            pc.match_substring_regex(pa.array([block]).cast(pa.string()), _PLAIN_ROWS)[
                0
            ].as_py()
        )
        if block:
            yield block
    ElementTree.fromstring(head + start_tag + end_tag + tail + sheet.read())


def _parse_numbers_at(
    data: np.ndarray,
    starts: np.ndarray,
    is_present: np.ndarray,
    digit_range: str,
    min_digit: int,
) -> np.ndarray:
    """Parse the numbers at ``starts``, or 0 where absent. The first character of ``digit_range`` has value ``min_digit``."""
    first, last = map(ord, digit_range)
    numbers = np.zeros(len(starts), np.int64)
    active_indices = np.flatnonzero(is_present)
    offset = 0
    while len(active_indices):
        chars = data[starts[active_indices] + offset]
        is_digit = (first <= chars) & (chars <= last)
        active_indices = active_indices[is_digit]
        offset = offset + 1
        numbers[active_indices] = (
            numbers[active_indices] * (last - first + 1)
            + chars[is_digit]
            - first
            + min_digit
        )
    return numbers


def _fill_sequential_numbers(numbers: np.ndarray) -> np.ndarray:
    """Replace each 0 with the previous number plus one."""
    indices = np.arange(len(numbers))
    last_explicit_indices = np.maximum.accumulate(indices * (numbers > 0))
    return numbers[last_explicit_indices] + indices - last_explicit_indices


def _parse_row_numbers(
    data: np.ndarray, starts: np.ndarray, last_row_no: int
) -> np.ndarray:
    explicit_numbers = _parse_numbers_at(
        data, starts + len('<row r="'), data[starts + len("<row ")] == ord("r"), "09", 0
    )
    numbers = _fill_sequential_numbers(np.append(last_row_no, explicit_numbers))
    _require_plain((np.diff(numbers) > 0).all())
    return numbers[1:]


def _columns(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    explicit_numbers = _parse_numbers_at(
        data, starts + len('<c r="'), data[starts + len("<c ")] == ord("r"), "AZ", 1
    )
    return _fill_sequential_numbers(
        np.maximum(explicit_numbers, np.diff(rows, prepend=-1) > 0)
    )


def _extract_cell_texts(
    block: bytes,
    tag_offsets: np.ndarray,
    ends: np.ndarray,
    shared_strings: pa.Array,
    read_cell: ReadCell,
) -> pa.Array:
    """Extract the text of each ``<v>`` or ``<t>`` at ``tag_offsets``, resolving shared strings and decoding escapes."""
    data = np.frombuffer(block, np.uint8)
    starts = tag_offsets + np.where(
        data[tag_offsets + 2] == ord(">"), len("<t>"), len(_PRESERVE_SPACE_TAG)
    )
    boundaries = np.column_stack([starts, ends]).ravel().astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(block)
    )
    texts = segments.take(np.arange(0, len(boundaries), 2))

    # The type is a cell's last attribute, so a single-letter type code is at a fixed offset from the value tag.
    cell_types = data[tag_offsets - 3] * (
        (data[tag_offsets + 1] == ord("v"))
        & (data[tag_offsets - 4] == ord('"'))
        & (starts < ends)
    )
    if (is_shared := cell_types == ord("s")).any():
        _require_plain(
            pc.all(
                pc.ascii_is_decimal(string_indices := texts.filter(is_shared))
            ).as_py()
        )
        _require_plain(
            pc.max(string_indices := string_indices.cast(pa.int64())).as_py()
            < len(shared_strings)
        )
        texts = pc.replace_with_mask(
            texts, is_shared, shared_strings.take(string_indices)
        )
    is_escaped = pc.match_substring_regex(texts, r"[&>\r]|_x").to_numpy(
        zero_copy_only=False
    )
    if (needs_decoding := is_escaped & ~is_shared | (cell_types == ord("b"))).any():
        cells = (
            block[block.rindex(b"<c", 0, offset) : block.index(b"</c>", offset)]
            for offset in tag_offsets[needs_decoding]
        )
        decoded_texts = [
            read_cell(ElementTree.fromstring(cell + b"</c>")) for cell in cells
        ]
        texts = pc.replace_with_mask(
            texts, needs_decoding, pa.array(decoded_texts, pa.string())
        )
    return texts


def _assemble_rows(
    row_nos: np.ndarray, column_nos: np.ndarray, texts: pa.Array, size: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Group non-empty cells into rows, filling gaps with nulls. ``size`` is the length of the source XML in bytes."""
    is_row_end = np.diff(row_nos, append=0) != 0
    offsets = np.append(0, np.cumsum(column_nos[is_row_end]))
    _require_plain(
        (is_row_end[:-1] | (np.diff(column_nos) > 0)).all()
        and offsets[-1] <= _MAX_CELLS_PER_BYTE * size
    )
    text_indices = np.full(offsets[-1], -1)
    text_indices[offsets[np.cumsum(is_row_end) - is_row_end] + column_nos - 1] = (
        np.arange(len(texts))
    )
    cells = texts.take(pa.array(text_indices, mask=text_indices < 0))
    return row_nos[is_row_end], pa.ListArray.from_arrays(
        offsets.astype(np.int32), cells
    )
