"""Small tables sampled from pools of edge-case values to produce many nulls, ties and duplicates.

All names, numbers and malformed lines are synthetic test data.
"""

import random
from collections.abc import Iterator
from datetime import date, datetime

from cupel.schemas import (
    CATEGORIES,
    CHANGE_TABLES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DELETIONS,
    DEMOGRAPHICS,
    FEED_LINES,
    LOCATIONS,
    MANUAL_SALES,
    PRODUCT_CHANGES,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
DELIVERY_DATES = [date(2025, 1, 8), date(2025, 1, 15), date(2025, 1, 22)]

_IDS = [None, -1, 2**63 - 1, *range(24)]
_NUMBERS = [None, "", " ", " k1", "K1 ", *(f"K{n}" for n in range(40))]
_ERP_NUMBERS = [
    *(None, "NAS", " NASK1", "NASNASK2", "nasK3", "NASK4     "),
    *(f"NASK{n}" for n in range(20)),
]
_NAMES = [
    None,
    "",
    "  ",
    " Ana",
    "Ana ",
    "ana",
    "Anna",
    "\tAna",
    "Ana\u00a0",
    "Åsa",
    "Яна",
    "𝒜na",
]
_CODES = [
    None,
    "",
    "M",
    "m ",
    " F",
    "S",
    "s",
    "R",
    "T",
    "Male",
    " female",
    "M\u00a0",
    "x",
]
_DAYS = [None, date(2020, 1, 1), date(2020, 2, 29), date(2023, 6, 1), date(2025, 1, 2)]
_BIRTHDAYS = [
    *(None, date(1923, 12, 31), date(1924, 1, 1), date(2025, 1, 1), date(2025, 1, 2)),
    *[date(1980, 2, 29)] * 8,
]
_PRODUCTS = [None, "", "P1 ", "p1", *(f"P{n}" for n in range(8))]
_RAW_KEYS = [
    *(
        None,
        "",
        "AA",
        "AA-BB-",
        "AA-BB-P1 ",
        "CC-DD-P1",
        "AA-BB-P2        ",
        " AA-BB-P3",
    ),
    *(
        f"{category}-P{n}"
        for n, category in enumerate(["AA-BB", "AA-BB", "CC-DD", "EE-FF", "GG-HH"] * 2)
    ),
]
_TIMES = [
    *(
        None,
        datetime(2018, 5, 1),
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 14, 18),
    ),
    *(datetime(2022, 1, 1), datetime(2024, 12, 31, 23, 59, 59), datetime(2026, 1, 1)),
]
_INT_DAYS = [
    *(
        None,
        0,
        -20230101,
        5489,
        202301011,
        20230230,
        21000229,
        20231301,
        20230100,
        99991231,
    ),
    *[
        20191220,
        20200101,
        20200229,
        20210228,
        20210314,
        20220314,
        20231231,
        20240701,
        20250101,
    ]
    * 3,
]
_VALUE_POOLS = {
    CUSTOMERS: [_IDS, _NUMBERS, _NAMES, _NAMES, _CODES, _CODES, _DAYS],
    PRODUCTS: [
        _IDS,
        _RAW_KEYS,
        _NAMES,
        [None, -1, 0, 7, INT_MAX],
        _CODES,
        _TIMES,
        _TIMES,
    ],
    SALES: [
        [None, "", "o1", *["O1"] * 20, *(f"O{n}" for n in range(60))],
        _PRODUCTS,
        [*_IDS, *range(24, 30), *[1] * 15],
        *[_INT_DAYS] * 3,
        [None, INT_MIN, -20, 0, 25, INT_MAX, *[20] * 6],
        [None, INT_MIN, -1, 0, INT_MAX, *[2] * 12],
        [None, INT_MIN, -10, 0, INT_MAX, *[10] * 12],
    ],
    DEMOGRAPHICS: [
        _ERP_NUMBERS,
        _BIRTHDAYS,
        _CODES,
    ],
    LOCATIONS: [
        [None, "-", "- K1", "K\u20131", " K-2 ", *(f"K-{n}" for n in range(8))],
        [
            None,
            "",
            " ",
            "de",
            " US",
            "usa ",
            "N/A",
            "France",
            "FRANCE ",
            "Österreich",
            "DE\u00a0",
        ],
    ],
    CATEGORIES: [
        [None, "AA_BB", "CC_DD", "EE_FF"],
        [None, " Gear", "Gear", "Cycles ", " "],
        [None, "Bells", " Hubs"],
        [None, "Yes", "yes ", " No"],
    ],
}
_ROW_COUNTS = {
    CUSTOMERS: 50,
    PRODUCTS: 90,
    SALES: 600,
    DEMOGRAPHICS: 40,
    LOCATIONS: 15,
    CATEGORIES: 9,
}
_BAD_FIELDS = [
    *(
        " 1",
        "1.0",
        "+7",
        "007",
        "-",
        "٣",
        "2147483648",
        "9223372036854775808",
        "1\u2028",
        '"a,b"',
    ),
    *(
        "2023-02-30",
        "0000-01-01",
        "0001-01-01",
        "2023-1-01",
        "2023-01-01 24:00:00",
        "01.02.2023",
    ),
    *("2023-01-01T00:00:00", "2023-01-01 10:00:60", "𝒜" * 50, "x" * 51, " " * 51),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every extract, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(table: str, count: int) -> list[tuple]:
        rows = [tuple(map(rng.choice, _VALUE_POOLS[table])) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 3)

    tables = {
        table: generate_rows(table, count) for table, count in _ROW_COUNTS.items()
    }
    for table, change_table in CHANGE_TABLES.items():
        null_key_row = (None, *tables[table][0][1:])
        rows = [*generate_rows(table, 25), *rng.sample(tables[table], 12), null_key_row]
        tables[change_table] = [
            (n, rng.choice(DELIVERY_DATES), *row) for n, row in enumerate(rows)
        ]
    tables[FEED_LINES] = [
        (n, *line) for n, line in enumerate(_generate_feed_lines(tables, rng))
    ]
    tables[MANUAL_SALES] = generate_rows(SALES, 200)

    # Late-arriving dimensions: a customer and a product arrive after their orders.
    # N6's versions are deleted one at a time; N7 is deleted and then reinserted.
    first_date, second_date, third_date = DELIVERY_DATES
    tables[CUSTOMER_CHANGES].append(
        (100, third_date, 25, "K3", "Late", "Comer", "S", None, None)
    )
    new_products = [
        (first_date, 50, "p1"),
        (first_date, 60, "N6"),
        (first_date, 61, "N6"),
    ]
    new_products += [(first_date, 70, "N7"), (third_date, 70, "N7")]
    tables[PRODUCT_CHANGES] += [
        (
            100 + n,
            delivery_date,
            version,
            f"AA-BB-{key}",
            f"New {n}",
            n,
            "R",
            None,
            None,
        )
        for n, (delivery_date, version, key) in enumerate(new_products)
    ]
    key_pools = [
        [None] * len(_VALUE_POOLS[table][0]) + _VALUE_POOLS[table][0]
        for table in CHANGE_TABLES
    ]
    deletions = [
        (rng.choice(DELIVERY_DATES), *map(rng.choice, key_pools)) for _ in range(40)
    ]
    deletions += [
        (second_date, None, 61, "O1"),
        (third_date, None, 60, " O2"),
        (second_date, 1, 70, None),
    ]
    tables[DELETIONS] = [
        (n, *record) for n, record in enumerate(deletions + deletions[:3])
    ]
    return tables


def csv_line(row: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def _generate_feed_lines(
    tables: dict[str, list[tuple]], rng: random.Random
) -> Iterator[tuple]:
    yield "another_feed", 0, 2, "a,b"
    for feed_no, (feed, columns) in enumerate(RAW_SCHEMAS.items(), start=1):
        header = ",".join(columns)
        lines = [
            None,
            "",
            "  ",
            "\t",
            header,
            "a;b",
            "," * (len(columns) - 1),
            "," * len(columns),
        ]
        lines += map(csv_line, tables[feed][:40])
        for field in _BAD_FIELDS:
            for column_index in range(len(columns)):
                row = rng.choice(tables[feed])
                lines.append(
                    csv_line((*row[:column_index], field, *row[column_index + 1 :]))
                )
        rng.shuffle(lines)
        # The last file has no header, and the second-to-last contains only a header.
        headers = [
            header,
            f"\ufeff {header.upper()} ",
            "",
            None,
            csv_line(tables[feed][0]),
            header,
        ]
        for file_index, first_line in enumerate(headers):
            yield feed, feed_no * 10 + file_index, 1, first_line
        for line_no, text in enumerate(lines, start=2):
            yield feed, feed_no * 10 + rng.choice([0, 1, 2, 3, 4, 6]), line_no, text
