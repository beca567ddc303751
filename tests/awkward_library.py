"""A small library dataset in which nearly every row is an edge case.

All names, addresses and malformed lines are synthetic. Values are sampled from short lists of
boundary cases, so that ties, duplicates, nulls and near matches often occur together.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

TITLES = [
    None,
    "",
    "  ",
    "007",
    "NULL",
    "Red Fox",
    " red  FOX ",
    'The "Best", Really',
    "Back\\slash\\",
    "Caf\u00e9 Noir",
    "Cafe\u0301 Noir",
    "a b c d",
    "a b c d e",
    "d c b a a",
    "\U0001f4da" * 60,
    "x" * 80,
]
NAMES = [
    None,
    "",
    "Ann Lee",
    "ann  lee ",
    "Anne Lee",
    "Ann Lea",
    "Ann L\U0001f4dae",
    "A",
    "Bo",
]
ADDRESSES = [None, "", " ", "1 Elm St", " 1 ELM  st", "y" * 30 + "  ", "y" * 31]
CATEGORIES = [None, "Classic", "Classic", "classic", "Classic ", "Poésie", ""]
STATUSES = ["yes"] * 5 + ["no", "no", "YES", "yes ", "", None]
PRICES = [None, "0.00", "3.75", "6.00", "6.01", "-1.25", "99999999.99"]
RAW_PRICES = [
    None,
    "",
    "7",
    "6.005",
    "-6.005",
    "007.25",
    "99999999.995",
    "1e3",
    " 5",
    "5.",
    ".5",
]
RAW_PRICES += ["+5", "٥", "9" * 45, "-0.001", "4.50", "4.50"]
DATES = [
    None,
    "2019-05-05",
    "2022-03-29",
    "2022-03-30",
    "2022-08-31",
    "2022-09-30",
    "2024-02-28",
]
DATES += [
    "2024-02-29",
    "2024-08-31",
    "2024-09-01",
    "2024-11-02",
    "2025-02-28",
    "2025-03-01",
]
DATES += [
    "2025-04-01",
    "2025-06-01",
    "2025-07-01",
    "2025-07-31",
    "2025-08-01",
    "2025-08-31",
]
DATES += ["2025-09-20"]
RAW_DATES = [
    "",
    "2025-02-29",
    "0000-01-01",
    "2025-1-5",
    "2025-01-05 ",
    "2025-01-05T00",
    "2025",
]
RAW_DATES += [None, "0001-01-01", "1582-10-10", "9999-12-31"] + ["2024-02-29"] * 9
QUALITIES = [None, "", " ", "Good", " good ", "WORN", "Unrecorded"]


class _RandomDataGenerator(random.Random):
    def id(self, prefix: str, count: int) -> str | None:
        """Return a valid ID (often the first), or sometimes a null, unknown, padded or long one."""
        valid_id = f"{prefix}{100 + self.choice([1, self.randint(1, count), self.randint(1, count)])}"
        invalid_ids = [
            None,
            "",
            f"{prefix}999",
            valid_id.lower(),
            f"{valid_id} ",
            valid_id + "0" * 50,
        ]
        return self.choice(invalid_ids) if self.random() < 0.15 else valid_id

    def moment(self) -> datetime:
        """Return a timestamp near the daylight saving gap in the test session's time zone."""
        return datetime(2025, 9, 6, 20) + timedelta(
            minutes=30 * self.randrange(20), microseconds=self.choice([0, 0, 1, -1])
        )

    def book(self, isbn: str | None, prices: list) -> tuple:
        field_choices = (
            TITLES,
            CATEGORIES,
            prices,
            STATUSES,
            NAMES[:4],
            [None, "Elm, Press"],
        )
        return (isbn, *map(self.choice, field_choices))

    def line(self, values: tuple) -> str:
        fields = [
            (
                self.choice(["", "NULL", '""', '"NULL"'])
                if value is None
                else (
                    value
                    if self.random() < 0.3 and not set(value) & set('",')
                    else '"' + value.replace('"', '""') + '"'
                )
            )
            for value in values
        ]
        line = ",".join(fields)
        malformed_lines = [
            line[: len(line) // 2],
            line + ",",
            line + '"',
            f" {line}",
            "",
            line + "\r",
        ]
        return (
            self.choice(malformed_lines) if self.random() < 0.15 else line
        ) + self.choice(["", "\r"])


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    choice = rng.choice

    def make_branch(key):
        return (key, rng.id("E", 12), choice(ADDRESSES), choice([None, "+0012"]))

    def make_employee(key, salaries):
        return (
            key,
            choice(NAMES),
            choice([None, "Clerk"]),
            choice(salaries),
            rng.id("B", 6),
        )

    def make_member(key, dates):
        return (
            key,
            choice(NAMES),
            choice([*ADDRESSES, f"{rng.randrange(9)} Oak Rd"]),
            choice(dates),
        )

    def make_loan(key, dates):
        return (
            key,
            rng.id("C", 30),
            choice(TITLES),
            choice(dates),
            rng.id("K", 35),
            rng.id("E", 12),
        )

    def make_return(dates):
        details = (
            choice([None, "Red Fox"]),
            choice(dates),
            choice([None, rng.id("K", 35)]),
        )
        return (rng.id("R", 150), rng.id("L", 200), *details, choice(QUALITIES))

    def make_request(seq):
        kind = choice(["issue"] * 6 + ["return"] * 6 + ["Issue"])
        recent_id = f"N{max(seq - rng.randrange(-2, 12), 0)}"
        if kind == "return":
            issued_id = choice([recent_id, recent_id, recent_id, rng.id("L", 200)])
        else:
            issued_id = choice(
                [f"N{seq}"] * 8 + [f"N{seq}" + " " * 12, recent_id, rng.id("L", 200)]
            )
        foreign_keys = (rng.id("C", 8), rng.id("K", 6), rng.id("E", 12))
        return (
            seq * 7 - 50,
            rng.moment(),
            kind,
            issued_id,
            *foreign_keys,
            rng.id("R", 9),
            "Good",
        )

    returns = [make_return(DATES) for _ in range(220)]
    changes = [
        (i, rng.id("C", 40), choice([*ADDRESSES, f"{i % 20} Oak Rd"]), rng.moment())
        for i in range(90)
    ]
    offline_loans = [
        make_loan(choice([rng.id("P", 50), rng.id("L", 260)]), RAW_DATES)
        for _ in range(120)
    ]
    id_prefixes = {
        "issued_status": "L",
        "members": "C",
        "books": "K",
        "employees": "E",
        "branch": "B",
    }
    deletes = [
        choice([*id_prefixes.items(), ("Books", "K"), ("return_status", "R")])
        for _ in range(120)
    ]
    csv_rows = {
        "return_status": [make_return(RAW_DATES)[:5] for _ in range(40)],
        "issued_status": [make_loan(rng.id("L", 60), RAW_DATES) for _ in range(60)],
        "books": [rng.book(rng.id("K", 60), RAW_PRICES + PRICES) for _ in range(90)],
        "members": [make_member(rng.id("C", 30), RAW_DATES) for _ in range(60)],
        "employees": [
            make_employee(rng.id("E", 12), RAW_PRICES + PRICES) for _ in range(40)
        ],
        "branch": [make_branch(rng.id("B", 6)) for _ in range(15)],
        "suppliers": [("S1", "Elm")] * 3,
    }
    lines = [
        (table, f"{table}, 100% part {index % 2}.csv", index // 2 + 1, rng.line(row))
        for table, rows in csv_rows.items()
        for index, row in enumerate(rows)
    ] + [("books", "only header.csv", 1, "isbn")]
    tables = {
        "branch": [make_branch(f"B{101 + i}") for i in range(8)],
        "employees": [make_employee(f"E{101 + i}", PRICES) for i in range(15)],
        "members": [make_member(f"C{101 + i}", DATES) for i in range(40)],
        "books": [rng.book(f"K{101 + i}", PRICES) for i in range(45)],
        "issued_status": [make_loan(f"L{101 + i}", DATES) for i in range(240)],
        "return_status": returns + returns[:20],
        "desk_requests": rng.sample([make_request(seq) for seq in range(400)], 400),
        "book_intake": [
            (i, *rng.book(rng.id("K", 80), RAW_PRICES)) for i in range(120)
        ],
        "loan_intake": [
            (i, *loan[:2], *loan[3:]) for i, loan in enumerate(offline_loans)
        ],
        "address_changes": changes + changes[:10],
        "delete_requests": [
            (i, table, rng.id(prefix, 45)) for i, (table, prefix) in enumerate(deletes)
        ],
        "import_lines": [(i, *line) for i, line in enumerate(lines)],
    }
    return tables | {
        "desk_deliveries": _generate_deliveries(rng, sorted(tables["desk_requests"]))
    }


def _generate_deliveries(
    rng: _RandomDataGenerator, requests: list[tuple]
) -> list[tuple]:
    """Generate two in-order batches, then one that corrects the second and one that corrects all."""
    uploads = []
    for index, request in enumerate(requests):
        on_time_batch = [2, 9, 10][3 * index // len(requests)]
        batch = rng.choice([on_time_batch] * 9 + [10 if on_time_batch == 9 else 11])
        uploads.append((batch, *request))
        if rng.random() < 0.1:
            uploads.append(
                (rng.choice([batch, 11]), *request[:3], "garbled", *request[4:])
            )
    rng.shuffle(uploads)
    return [(i, *upload) for i, upload in enumerate(uploads)]
