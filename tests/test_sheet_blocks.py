"""Test that block decoding of large sheets matches the XML parser. All sheets, valid or malformed, are synthetic."""

import random

import pyarrow as pa
import pytest

from haulshare.sources import decoding, sheet_blocks
from tests.support import make_workbook

SHARED_STRINGS_XML = (
    "<si><t>Placa</t></si><si><t></t></si><si><t> a &amp; _x005F_x0041_ </t></si>"
)
PLAIN_CELLS = [
    "/>",
    ' s="3"></c>',
    "><v>1.5</v></c>",
    "><v></v></c>",
    ' s="12" t="n"><v>2</v></c>',
    ' t="b"><v>1</v></c>',
    ' t="b"><v>0</v></c>',
    ' t="b"><v></v></c>',
    ' t="s"><v></v></c>',
    ' t="s"><is><t>1</t></is></c>',
    ' t="str"><v>_x0041_ &lt;c</v></c>',
    ' t="inlineStr"><is><t></t></is></c>',
    ' t="inlineStr"><is><t>a&amp;b > &#233;_x000D_\r\nc</t></is></c>',
    ' t="inlineStr"><is><t xml:space="preserve"> Até\n"s"\t🚚 </t></is></c>',
    *(f' t="s"><v>{index}</v></c>' for index in range(3)),
]
FALLBACK_ROWS = [
    "<!-- <row><c><v>9</v></c></row> -->",
    "<row><c><f>1+1</f><v>2</v></c></row>",
    "<row><c><v><![CDATA[</row></sheetData>]]></v></c></row>",
    '<row><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c></row>',
    '<row><c r="C1"><v>1</v></c><c r="A1"><v>2</v></c><c r="A1"><v>3</v></c></row>',
    '<row><c r="ZZZ1"><v>1</v></c></row>',
    f"<row><c><v>{'long ' * 2000}</v></c></row>",
    '<row><c t="s"><v> 2</v></c></row>',
    '<row><c t="s"><v>0x1</v></c></row>',
    '<row><c t="s"><v>3</v></c></row>',
    "<row><c><v>&unknown;</v></c></row>",
    "<row><c><v>]]></v></c></row>",
    "<row><c><v>\x01</v></c></row>",
    '<row x14ac:dyDescent="0.25"/>',
    '<row r="2"/>',
    "<row>",
    "</sheetData><broken>",
]


def generate_plain_rows(seed, count=600):
    rng, rows, row_number = random.Random(seed), [], 0
    for _ in range(count):
        row_step = rng.choice([0, 0, 1, 3])
        row_number = row_number + (row_step or 1)
        column = 0
        cells = ""
        for _ in range(rng.randrange(8)):
            column_step = rng.choice([0, 0, 1, 2, 7])
            column += column_step or 1
            column_letters = "A" * (column > 26) + chr(ord("A") + (column - 1) % 26)
            cells += (
                "<c"
                + f' r="{column_letters}{row_number}"' * (column_step > 0)
                + rng.choice(PLAIN_CELLS)
            )
        start_tag = (
            "<row"
            + f' r="{row_number}"' * (row_step > 0)
            + rng.choice(["", ' spans="1:9" ht="12.8"'])
        )
        rows.append(f"{start_tag}>{cells}</row>" if cells else f"{start_tag}/>")
    return "".join(rows)


def decode_rows(rows, held_bytes=1 << 20):
    file_record = {
        "file_path": "a",
        "role": "registry",
        "only_sheet": None,
        "content": make_workbook({"a": rows}, SHARED_STRINGS_XML),
    }
    batches = decoding.decode_workbooks(
        held_bytes, [pa.RecordBatch.from_pylist([file_record])]
    )
    return pa.Table.from_batches(batches, decoding.RECORD_SCHEMA).to_pylist()


def decode_with_xml_parser(rows, **options):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decoding, "_LARGE_SHEET_BYTES", float("inf"))
        return decode_rows(rows, **options)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(sheet_blocks, "BLOCK_BYTES", 2_000)


@pytest.mark.parametrize("seed", range(5))
def test_plain_rows_decode_without_per_cell_xml_parsing(seed, monkeypatch):
    rows = (
        generate_plain_rows(seed)
        + "<row></row>" * 500
        + "<row><c><v></v></c></row>" * 200
        + "<row><c><v>1</v></c></row>"
    )
    expected = decode_with_xml_parser(rows)
    monkeypatch.setattr(
        decoding._SheetReader, "_rows", lambda *_: pytest.fail("parsed cell by cell")
    )
    assert len(expected) > 300 and decode_rows(rows) == expected


@pytest.mark.parametrize("other", FALLBACK_ROWS, ids=range(len(FALLBACK_ROWS)))
def test_xml_parser_fallback_does_not_drop_or_duplicate_rows(other):
    rows = generate_plain_rows(0) + other + "<row><c><v>last</v></c></row>"
    actual = decode_rows(rows)
    expected = decode_with_xml_parser(rows)
    if expected[-1]["problem"] is None:
        assert actual == expected
    else:
        assert actual[-1] == expected[-1] | {"is_open": True}


def test_shared_strings_over_memory_limit_remain_unresolved():
    actual = decode_rows(generate_plain_rows(1), held_bytes=1)
    assert any(
        record["string_nos"] for record in actual
    ) and actual == decode_with_xml_parser(generate_plain_rows(1), held_bytes=1)
