"""A small edge-case dataset, skewed so that one hot key accounts for a third of each table.

All names, amounts and malformed lines are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import utc

CLIENT_IDS = [
    "1",
    "01",
    " 1",
    "1 ",
    "9",
    "10",
    "é",
    "Я",
    "\U0001f600",
    "\uffee",
    "\t",
] + [str(number) for number in range(100, 240)]
BLANK_IDS = [None, "", "  "]
NAMES = [
    None,
    "",
    " ",
    "Ana",
    "ana ",
    "Anna",
    "Anne",
    "Nana",
    "Añna",
    "Жан",
    "Жанн",
    "a",
    "b",
]
PROVINCES = ["North"] * 6 + ["South", "north", "North ", "", None, None]
INCOME_TEXTS = [
    None,
    "",
    "  ",
    "100",
    "100.0",
    " 1.005 ",
    "-1.005",
    "1e3",
    ".5",
    "7.",
    "+2",
]
INVALID_INCOME_TEXTS = ["NaN", "N/A", "1,000", "1e12", "999999999999.995", "5\t", "."]
AMOUNTS = [None] + [
    Decimal(text) for text in "0 1 1 2.01 -2.01 -0.01 9999.99 10000 250000".split()
]
IMPUTED_FLAGS = [False, False, True, None]
CODES = ["A-1", "a-1", " a-1 ", "A-1\t", "méd", "MÉD", "B", "c", "new", "Unknown"]
TIERS = ["Entry", "entry", " Plus ", "", None]
PRODUCT_STATUSES = ["Active", " ACTIVE ", "active\t", "Inactive", "", None]
LAPSE_STATUSES = ["Lapsed", " lapsed", "Pending", "Reinstated", "Lapsed\t", " ", None]
POLICIES = [None, "", " ", "p1", "P1"] + [f"P{number}" for number in range(2, 60)]
DATES = [
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2025, 2, 1),
    date(2025, 2, 2),
    date(2026, 2, 9),
]
DATES += [date(2025, 3, 31), date(2025, 4, 1), date(2026, 7, 1), date(2026, 12, 31)]
INVALID_DATES = [None, date(1900, 1, 1), date(2023, 12, 31), date(2027, 1, 1)]
INVALID_DATE_KEYS = [None, 0, -1, 20231231, 20250230, 20251301, 20270101, 2**62]
TIMESTAMPS = [
    utc(day.year, day.month, day.day) + timedelta(microseconds=offset)
    for day in [
        *DATES,
        date(1969, 12, 31),
        date(2026, 12, 1),
        date(2027, 3, 1),
        date(2028, 1, 1),
    ]
    for offset in (-1, 0, 1)
]

CLIENT_FILES = [
    "",
    "\n\r\n",
    "\ufeff",
    "client_id,name,income,province",
    '\ufeff"client_id","name","income","province"\r\n'
    '"1","Doe, ""J""","","North"\r\n\r\n9,,N/A,\r\n',
    "\n Province ,Client ID,Extra,\tINCOME\n"
    'North,1,x,12.5\nNorth,10\nNorth,9,x,1,2\n"cut,9,x,1\n \n',
    "client_id,name,Client ID\n1,a,1\n\n2\n",
    'client_id,name\n1,5" tall\n10,"open, to the end\n"é"x,"a""\n,nobody\n" ",blank',
    "client_id,,\n1,,\n",
    "name\nonly\n",
    "client_id,name,income,province\n"
    + "1,Same,10,North\n" * 20
    + "777,New,1e2,South\n",
]
PRODUCT_FILES = [
    "",
    "banner only",
    "a|banner|of|four\r\na-1|Plan|Entry|Active\r\n\r\n A-1 | Plan 2 ||active \r\n",
    'a lone " quote\nb|"Pipe | and ""quote"""|Plus|Inactive\nc|short\nc|x|y|z|long\n"cut|x|y|z\n',
    '\nméd|After an empty banner|""|ACTIVE\n |No code|Entry|Active\n|||\nz|x|y|"open | end',
]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)

    def sample_skewed(pool: list):
        """Return the first value a third of the time, and a uniformly random one otherwise."""
        return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)

    def make_rows(count: int, *pools: list) -> list[tuple]:
        return [tuple(sample_skewed(pool) for pool in pools) for _ in range(count)]

    def add_ids(rows: list[tuple]) -> list[tuple]:
        """Prepend a unique ID to each row. The IDs are unordered and non-contiguous."""
        ids = rng.sample(range(1, 3 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def make_file_rows(contents: list[str]) -> list[tuple]:
        file_metadata = make_rows(
            2 * len(contents), ["a.csv", "b c+%.txt", "A.csv"], TIMESTAMPS[4:14:3]
        )
        return add_ids(
            [(*metadata, text) for metadata, text in zip(file_metadata, contents * 2)]
        )

    existing_ids = CLIENT_IDS[:1] + CLIENT_IDS[3:4] + CLIENT_IDS[11:130]
    attributes = make_rows(
        len(existing_ids), NAMES[::-1], AMOUNTS[::-1], PROVINCES, IMPUTED_FLAGS
    )
    clients = add_ids(
        [(client_id, *row) for client_id, row in zip(existing_ids, attributes)]
    )
    existing_codes = ["A-1", "MÉD", "B", "c", "OLD", "IDLE"]
    attributes = make_rows(len(existing_codes), NAMES, TIERS, [True, False])
    products = add_ids([(code, *row) for code, row in zip(existing_codes, attributes)])

    ids = CLIENT_IDS + BLANK_IDS * 4
    codes = CODES + BLANK_IDS
    policies = POLICIES[::-1]
    client_keys = [client[0] for client in clients[:80]] + [None, -1]
    product_keys = [product[0] for product in products[:5]] + [None, -1]
    date_keys = [int(f"{day:%Y%m%d}") for day in DATES] * 3 + INVALID_DATE_KEYS
    lapses = make_rows(
        400,
        ids,
        codes,
        DATES + INVALID_DATES,
        policies,
        AMOUNTS,
        LAPSE_STATUSES,
        TIMESTAMPS,
    )
    duplicate = ("1", "a-1", DATES[0], policies[0], AMOUNTS[2], "Lapsed", TIMESTAMPS[0])
    incomes = INCOME_TEXTS[::-1] * 3 + INVALID_INCOME_TEXTS
    facts = make_rows(
        600,
        policies,
        client_keys,
        product_keys,
        date_keys,
        AMOUNTS,
        LAPSE_STATUSES,
        TIMESTAMPS,
    )
    checks = make_rows(
        90,
        ["a", "A", "b"],
        TIMESTAMPS[:9],
        ["FAIL", "PASS", "fail"],
        [0, 1, 7],
        ["text"],
    )
    return {
        "client_files": make_file_rows(CLIENT_FILES),
        "product_files": make_file_rows(PRODUCT_FILES),
        "raw_lapses": lapses
        + [duplicate] * 200
        + [(*[None] * 6, ts) for ts in TIMESTAMPS[:4]],
        "stg_clients": add_ids(
            make_rows(400, ids, NAMES, incomes, PROVINCES, DATES[:4])
        ),
        "stg_products": add_ids(
            make_rows(80, codes, NAMES, TIERS, PRODUCT_STATUSES, DATES[:4])
        ),
        "dim_clients": clients,
        "dim_products": products,
        "dim_date": [
            (20240101, date(2024, 1, 1), 2024, 1, "January", True),
            (20200101, date(2020, 1, 1), 2020, 1, "Jan", False),
        ],
        "fct_lapses": add_ids(facts),
        "client_audit": add_ids(
            make_rows(
                150,
                ids,
                NAMES,
                AMOUNTS,
                PROVINCES,
                ["ARCHIVED"],
                ["any"],
                TIMESTAMPS[::-1],
            )
        ),
        "quality_log": add_ids(checks),
    }
