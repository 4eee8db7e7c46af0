"""Small raw exports full of edge cases. All values, including the corrupted ones, are synthetic.

Values are drawn from short lists to produce key collisions, tied dates and duplicate rows. The
data is skewed: one account holder has about a third of the rows in each table.
"""

import datetime
import math
import random

from meterhouse.sources import layouts

HOT_HOLDER = ("00000000007", 1)
ACCOUNTS = [
    None,
    "",
    " 1",
    "1",
    "01",
    "1.0",
    "Ω",
    "\uffff",
    "😀",
    *(f"{n:011d}" for n in range(70)),
]
SUCCESSORS = [None, -1, 0, 0, 0, 0, 1, 1]
METERS = [None, "", "M2", "M10", "Μ2", "m2 " + "remark " * 300]
RATES = [None, "", "01", "1", "10", "10", "10", "61", "77", "unlisted"]
NUMBERS = [None, math.nan, math.inf, -math.inf, -5.0, -0.0, 0.0, 0.0, 0.25, 999_999.5]
SUPPLIERS = [None, "", "Π", "π", "ΠΑ", "α", "α", "α", "β", "ξ", "A"]
SPLITS = ["train", "train", "train", "test", "test", "spare"]
START_TEXTS = [
    None,
    "",
    "1199-11-22",
    "1199-12-08",
    "1199-01-01",
    "2019-2-3",
    "2019-02-30",
]
START_TEXTS += [
    " 2019-01-01",
    "2019-01-01\n",
    "2019-01-01T10:00",
    "2262-01-01",
    "2019-01",
]
FREE_TEXT_DATES = [
    None,
    "",
    "abc",
    "1122010",
    "31/02/2019",
    "2019-02-01",
    "5/6/99",
    "1/1/999",
]
FREE_TEXT_DATES += [
    "στις 4.12.19",
    "8–5–2019",
    "1😀2😀2019",
    "١/٢/٢٠١٩",
    "010219",
    "1 / 2 / 2019",
]
# Cluster centres: towns, both sides of the antimeridian, and the North Pole.
CENTRES = [(23.7, 38.0), (23.7, 38.0), (23.706, 38.0), (-0.001, -0.001), (179.999, 5.0)]
CENTRES += [(-179.999, 5.0), (40.0, 89.999), (-140.0, 89.999)]
INVALID_POSITIONS = [
    (None, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (23.7, None),
    (math.nan, 1.0),
    (181.0, 1.0),
]
EDGE_CASE_FIELDS = {
    "string": [
        "",
        "01",
        "NA",
        "null",
        " x ",
        "α",
        '"a|b"',
        '"say ""hi"""',
        '""',
        "x" * 20_000,
    ],
    "bigint": ["", "+7", "-0", "007", "NA", "1.0", " 1", "9223372036854775808", "٣"],
    "double": [
        "",
        "1e3",
        "-.5",
        "5.",
        '"2.5"',
        "1,5",
        "NaN",
        "12d",
        "Infinity",
        "1e",
        "3 kWh",
    ],
    "date": [
        "",
        "2023-1-5",
        '"2023-01-05"',
        "2023-02-30",
        "1199-11-22",
        "2023-03",
        "N/A",
    ],
    "boolean": ["", "incompl", "COMPL", "true", "NULL"],
}
VALID_FIELDS = {
    "string": "text",
    "bigint": "3",
    "double": "12.5",
    "date": "2023-03-17",
    "boolean": "compl",
}


def generate_edge_case_exports(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_holder() -> tuple:
        return (
            HOT_HOLDER
            if rng.random() < 1 / 3
            else (choice(ACCOUNTS), choice(SUCCESSORS))
        )

    def random_date() -> datetime.date | None:
        if rng.random() < 0.04:
            return None
        return datetime.date(
            rng.randint(2018, 2020), rng.randint(1, 12), choice([1, 2, 28])
        )

    def random_number() -> float | None:
        return (
            choice(NUMBERS) if rng.random() < 0.25 else float(2 ** rng.randint(0, 12))
        )

    def make_reading() -> tuple:
        account, successor = random_holder()
        meter = choice(METERS) if rng.random() < 0.015 else f"meter of {account}"
        return (
            account,
            successor,
            meter,
            choice(RATES),
            random_number(),
            random_date(),
            choice(SPLITS),
        )

    def random_position() -> tuple:
        if rng.random() < 0.4:
            return choice(INVALID_POSITIONS)
        lon, lat = choice(CENTRES)
        return lon + rng.randint(-1, 1) * 0.0009, lat + rng.randint(-3, 1) * 0.0009

    def make_record() -> tuple:
        voltage = choice([None, "", "LOW", "LOW", "MED", "low", "LOW ", "HIGH"])
        power = choice([None, "", "01", "01", "01", "11", "99"])
        codes = power, choice([None, "*", "", "9", "9", "10"])
        return (
            *random_holder(),
            voltage,
            random_number(),
            *codes,
            choice([None, 0, 1]),
            *random_position(),
            choice(SPLITS),
        )

    def make_contract() -> tuple:
        start = choice(START_TEXTS) if rng.random() < 0.2 else str(random_date())
        end = random_date() if rng.random() < 0.8 else None
        return (
            *random_holder(),
            choice(SUPPLIERS),
            choice(SUPPLIERS),
            start,
            end,
            choice(SPLITS),
        )

    def make_request() -> tuple:
        request_type = choice(
            [None, "", " ", "unknown", "discon", "discon", "discon", "recon", "Recon"]
        )
        status = choice([None, "", "compl", "compl", "compl", "incompl", "COMPL"])
        return (
            *random_holder(),
            request_type,
            status,
            random_date(),
            random_date(),
            choice(SPLITS),
        )

    def random_date_text() -> str | None:
        date = random_date()
        return (
            choice(FREE_TEXT_DATES)
            if rng.random() < 0.5 or not date
            else f"{date:%d/%m/%Y}"
        )

    def make_theft() -> tuple:
        location = choice(
            [None, "", "ΑΓΝΩΣΤΟ", "ΑΠΕΥΘΕΙΑΣ  ΑΠΟ ΤΟ ΔΙΚΤΥΟ", "ΑΠΕΥΘΕΙΑΣ ΑΠΟ ΤΟ ΔΙΚΤΥΟ"]
        )
        method = choice(
            [None, "ΑΓΝΩΣΤΟΣ", "αγνωστος", "Μέσω Στοχευμένων Ελέγχων", "it's \\ ${odd}"]
        )
        return (
            *random_holder(),
            random_date_text(),
            random_date_text(),
            random_date(),
            random_number(),
            location,
            method,
        )

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def add_row_numbers(rows: list[tuple], start: int) -> list[tuple]:
        return [(*row, start + 3 * index) for index, row in enumerate(rows)]

    request_to_correct = (
        *HOT_HOLDER,
        "discon",
        "compl",
        datetime.date(2014, 3, 1),
        datetime.date(2004, 3, 4),
    )
    return {
        "raw_consumptions": add_row_numbers(
            generate_with_duplicates(make_reading, 2400), start=-5
        ),
        "raw_records": generate_with_duplicates(make_record, 320),
        "raw_representations": generate_with_duplicates(make_contract, 500),
        "raw_requests": add_row_numbers(
            generate_with_duplicates(make_request, 600), start=1806226
        )
        + [
            (*request_to_correct, "train", 1806225),
            (*request_to_correct, "test", 1806225),
        ],
        "raw_thefts": generate_with_duplicates(make_theft, 100),
        "raw_tests": generate_with_duplicates(
            lambda: (*random_holder(), choice([None, 1.0])), 40
        )
        + [("stranger", 0, None)],
        "raw_powers": [
            ("01", "Μονοφασική 6,5 kVA"),
            ("11", "Τριφασική 100"),
            ("11", "Σύνδεση Τριφασική 085, πρώην Μονοφασική 12"),
            ("11", "Τριφασική 99999999999999999999"),
            ("12", "Τριφασική  70"),
            ("13", "Τριφασική"),
            (None, "μονοφασική 5"),
            (None, None),
        ],
        "raw_rates": [
            ("01", "Old"),
            ("1", ""),
            ("10", "Home"),
            ("61", "School"),
            ("61", "School"),
        ]
        + [
            ("77", None),
            ("77", "Named"),
            ("30", "Unused"),
            (None, "Blank"),
            (None, None),
        ],
        "raw_suppliers": [
            ("α", "Same"),
            ("β", "Same"),
            ("π", None),
            ("ξ", "Old"),
            ("ξ", "New"),
        ]
        + [("ω", ""), (None, "Nobody"), (None, "Nobody")],
        "raw_uses": [
            ("9", "Hotel"),
            ("10", None),
            ("10", "Stairs"),
            ("5", "Unused"),
            (None, ""),
        ],
        "export_lines": [
            line
            for layout in layouts.DELIVERY_LAYOUTS
            for line in _generate_delivery_lines(rng, layout)
        ],
    }


def _generate_delivery_lines(
    rng: random.Random, layout: layouts.ExportLayout
) -> list[tuple]:
    columns = [(layout.header(name), dtype) for name, dtype in layout.types.items()]
    variants = {
        "plain": columns,
        "shuffled": rng.sample(
            [*columns, ("REMARKS", "string"), ("", "string")], len(columns) + 2
        ),
        "quoted": [(f'"{name}"', dtype) for name, dtype in columns],
        "short": columns[:-1],
        "lower": [(name.lower(), dtype) for name, dtype in columns[:1]] + columns[1:],
        "bare": columns,
    }
    lines = []
    for variant, fields in variants.items():
        header = "|".join(name for name, _ in fields)
        body = [
            "|".join(
                (
                    rng.choice(EDGE_CASE_FIELDS[dtype])
                    if rng.random() < 0.3
                    else VALID_FIELDS[dtype]
                )
                for _, dtype in fields
            )
            for _ in range(30)
        ]
        body += [
            "",
            " ",
            header,
            body[0],
            body[1] + "|",
            body[2].rpartition("|")[0] + "cut",
        ]
        file_lines = (
            [header] if variant == "bare" else [header, *rng.sample(body, len(body))]
        )
        # Line numbers start below zero and have large gaps between them.
        file_name = f"{layout.name}_{variant}.csv"
        lines += [
            (file_name, 9000 * n - 20_000, layout.name, text)
            for n, text in enumerate(file_lines)
        ]
    return rng.sample(lines, len(lines))
