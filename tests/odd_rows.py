"""Edge-case rows for every input table. All rows, including their malformed strings, are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import SAMPLE_TIMESTAMP, read_rows, write_tables

_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "nan",
    "0",
    "-0",
    "+80",
    "80",
    "350",
    "3.5e2",
    ".5",
    "5.",
    "\u00a012.5\t",
    "80,5",
    "R$ 80",
    "R$ -1.234,56",
    "1.234.567",
    "inf",
    "1e12",
    "1e-400",
    "0.0000005",
    "-0.004",
    "0.005",
    "1d",
    "0x10",
    "1_000",
    "١٢",
]
_YEARS = [
    None,
    "",
    "0",
    "-1",
    "19",
    "1944",
    "1945",
    "2019",
    "2019.0",
    "2019.5",
    "2022.5",
    "2025",
    "2026",
    "2019/2020",
]
_CELLS = {
    "month_label": [
        None,
        "",
        "NULL",
        " ",
        "Janeiro/2025",
        "Fevereiro/2025",
        "Abril/2025",
        "Janeiro/2024",
        "Maio/2019",
        "Janeiro/2025\n",
        "Janeiro/ 2025",
        "Janeiro /2025",
        "Janeiro/0999",
        "Janeiro/-5",
        "Janeiro/+2025",
        "/2025",
        "Janeiro/1234567890",
        "Janeiro,Fevereiro/2025",
        "01/02/2025",
        "Marc\u0327o/2025",
        "Acumulado",
        "Julho/٢٠٢٥",
    ],
    "license_plate": [
        None,
        "",
        "  ",
        "nan",
        "TOTAL",
        "odd1234",
        "ODD-1234",
        "ODD 1C34",
        "\u3000ODD1C34\u2028",
        "ODD1C34\n",
        "ß1",
        "REG0001",
        "REG0002",
        "REG0003",
        "\U0001f69a",
        "Ａ",
        *(f"ODD{number:04}" for number in range(40)),
    ],
    "transaction_amount": _NUMBERS,
    "equipment_value": [
        *_NUMBERS,
        "-5",
        "300000",
        "300000.000001",
        "299999.9999995",
        "250000",
        "1000",
        "2e6",
    ],
    "equipment_type": [
        None,
        "",
        " ",
        "none",
        " nan ",
        "semi cav",
        "Semi",
        "carreta ls",
        "toco",
        "N/A",
        " N/A ",
    ],
    "equipment_brand": [
        None,
        "",
        " ",
        "NA",
        "Marca",
        "Marca ",
        "\u00a0Marca",
        "MARCA",
        "Desconhecido",
    ],
    "equipment_model": [
        None,
        "",
        "007",
        'a "b", c\\',
        "two\nlines",
        "three\r\nlines\r",
        " padded ",
        "#1",
        "x" * 9000,
    ],
    "manufacture_year": _YEARS,
    "model_year": _YEARS,
    "entry_type": [None, "", "ROUBO", "Roubo", "ROUBO ", "RARO"],
    "fund": [None, None, "", " ", "FAP", "FAP", "DPA", "fap", "FAP "],
    "posted_at": [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        *(datetime(2025, month, 1, tzinfo=UTC) for month in (1, 2, 7)),
        *(
            datetime(2025, month, 1, tzinfo=UTC) - timedelta(microseconds=1)
            for month in (1, 2, 7)
        ),
    ],
}

_SHEETS = {
    9001: (
        [
            "FIPE",
            " Placa ",
            "Valor Fipe",
            "PLACA\u00a0",
            None,
            "ANO FABRICAÇÃO",
            "chassi",
            "Chassi ",
        ],
        [
            ["1", "WRONG", "410000", " reg0001 ", None, "2020", "unused", "c1"],
            ["1", "WRONG", "", "REG0002", None, "0", "unused", " C1 "],
            [
                "1",
                "WRONG",
                "-4",
                "REG0003",
                None,
                "-1",
                "unused",
                "N/A",
                "beyond the headers",
            ],
            ["1", "WRONG", "0", "REG0004", None, None, "unused", "N/A"],
            ["1", "WRONG", "9", "Total", None, "2020", "unused", "C1"],
            ["1", "WRONG", "9"],
            [],
        ],
    ),
    9002: (
        ["license plate", "model_year", "equipment_value"],
        [
            ["REG0001", "2019", "300000"],
            ["REG0001", "2019.0", "410000.0"],
            ["ODD0001", "2030"],
            ["placa", "1", "1"],
        ],
    ),
    9003: (
        ["Placa", "Chassi"],
        [["REG0002", "C2"], ["REG0005", "C2"], ["REG0005", "C3"], ["AAA0000", "C3"]],
    ),
    9004: (None, [["REG0001", "999999"]]),
    9005: ([], [["REG0001"]]),
    9006: (["Ano Fabricac\u0327a\u0303o", "Placa"], [["2001", "REG0006"]]),
}

_TIERS = [
    (9001, "odd", "\u00a0", "-10", "0", "5"),
    (9002, "odd", "Ponto", "0,000001", "0,000001", "-3"),
    (9003, "odd", "Sem Valor Definido", "1000", "1000", "80"),
    (9004, "odd", "Fora da Faixa", "R$ 300.000,000001", "NaN", "abc"),
    (9005, "odd ", "N/A", "1e3", "1e13", "1,5e2"),
    (9006, "", None, None, None, None),
]

_RULES = [
    (9001, "null members", "FUNDO", "not in", [None, "DPA"], None),
    (9002, "only null", "FUNDO", "in", [None], None),
    (9003, "accents", "ENTRY_TYPE", "contains", None, "\u00a0colisão|^ROUBO$"),
    (9004, "nullable field", "YEAR", "contains", ["ignored"], "^"),
    (9005, "unknown field", "FILIAL", "contains", None, "("),
    (9006, "unknown operator", "FUNDO", "IN", [], "("),
    (9007, "dangling", "EQUIPMENT_MODEL", "contains", None, "*a"),
]

_COSTS = [
    ("Maio/2019", -3, 10.0, 1.0),
    ("/2025", 4, float("nan"), 8.0),
    (" ", 2, float("inf"), float("-inf")),
    ("NULL", 1, 1.0, 1.0),
]


def generate_edge_case_charges(count: int = 900) -> list[dict]:
    """Generate charges from random edge-case values, with some duplicates and a shuffled ``row_seq``."""
    rng = random.Random(7)
    charges = [
        {column: rng.choice(values) for column, values in _CELLS.items()}
        for _ in range(count)
    ]
    for charge in charges:
        if str(charge["license_plate"]).startswith("REG"):
            charge["equipment_value"] = rng.choice([None, "-5", "-7"])
    charges += charges[:40] + charges[:5]
    row_seqs = rng.sample(range(-10 * len(charges), 0), len(charges))
    return [
        {"row_seq": seq, **charge}
        for seq, charge in zip(row_seqs, charges, strict=True)
    ]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir`` with the edge-case rows appended."""
    rows = [
        (sheet_id, row_no, cells)
        for sheet_id, (_, body) in _SHEETS.items()
        for row_no, cells in enumerate(body, start=2)
    ]
    sheets = [
        (sheet_id, "odd.xlsx", str(sheet_id), headers, SAMPLE_TIMESTAMP)
        for sheet_id, (headers, _) in _SHEETS.items()
    ]
    extra_rows = {
        "charge_ledger": generate_edge_case_charges(),
        "registry_sheets": sheets,
        "registry_rows": [*rows, *rows[:3], (9999, 2, ["REG0007", "5"])],
        "source_files": [],
        "tariff_tiers": _TIERS,
        "filter_rules": _RULES,
        "cost_inputs": _COSTS,
    }
    return write_tables(
        output_dir,
        **{
            name: [*read_rows(sample_dir, name), *added]
            for name, added in extra_rows.items()
        },
    )
