"""A small synthetic test dataset covering the edge cases the tables may contain.

The data is skewed: one card, one terminal, one position and one duplicated row each account for
about a third of their table. Values cluster at rule boundaries, ids include the minimum and maximum
int64 values, and nulls appear throughout.
"""

from __future__ import annotations

import random
from pathlib import Path

from tests.support import append_to_tables, make_timestamp

_IDS = [2**63 - 1, -(2**63), -1, 2**32 - 1, 7, 2**33 + 7, *range(8, 110, 3)]
_DAYS = [
    *range(1, 30),
    *range(55, 70),
    *range(118, 132),
    *range(138, 160),
    25_000,
    182_000,
]
_SECONDS = [
    -5,
    0,
    1,
    599,
    600,
    1_200,
    1_801,
    3_000,
    3_599,
    3_600,
    4_200,
    86_399,
    86_400,
]
_AMOUNTS = [-30.0, -0.0, 0.0, 0.01, 20.0, 44.0, 150.0, 219.99, 220.0, 220.5, 300.0, 1e9]


def write_edge_case_data(data_dir: Path, seed: int = 0) -> str:
    """Write all eight tables, each as three files."""
    tables = generate_edge_case_tables(seed)
    for part in range(3):
        append_to_tables(
            data_dir, **{name: rows[part::3] for name, rows in tables.items()}
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all eight tables, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    transactions = gen.with_copies([gen.transaction() for _ in range(2_000)])
    return {
        "card_transactions": transactions,
        "customer_profiles": [gen.customer(id_) for id_ in _IDS[:-4]],
        "terminal_profiles": [
            (id_, *gen.position()) for id_ in [*_IDS, *range(200, 320)]
        ],
        "compromised_terminals": gen.with_copies([gen.report() for _ in range(24)]),
        "compromised_customers": gen.with_copies([gen.report() for _ in range(24)]),
        "terminal_updates": gen.with_copies([gen.update(id_) for id_ in range(200)]),
        "transaction_lines": gen.payment_lines(transactions),
        "compromise_lines": gen.report_lines(),
    }


class _EdgeCaseGenerator(random.Random):
    def or_null(self, value):
        return None if self.random() < 0.05 else value

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        non_null_row = next(row for row in rows if None not in row)
        rows = (
            rows
            + [non_null_row] * (len(rows) // 2)
            + self.sample(rows, len(rows) // 10)
        )
        return self.sample(rows, len(rows))

    def party(self) -> int:
        return 7 if self.random() < 1 / 3 else self.choice([*_IDS, 999])

    def position(self) -> tuple:
        x, y = self.choice(
            [
                (3.0, 4.0),
                (3.0, 4.0),
                (float(self.randint(-8, 8)), float(self.randint(-8, 8))),
                (self.gauss(-5, 0.8), self.gauss(0, 0.8)),
                (self.gauss(-5, 0.8), self.gauss(3, 0.5)),
                (self.uniform(-900, 900), self.uniform(-9, 9)),
            ]
        )
        return self.or_null(x), self.or_null(y)

    def customer(self, customer_id: int) -> tuple:
        mean = self.choice([-1.0, 0.0, 5.0, 20.0, 44.0, 100.0, self.uniform(5, 100)])
        std = self.choice([mean / 2, mean / 2, 0.0, -1.0])
        rate = self.choice([-1.0, 0.0, 0.3, 2.0, 4.0, 25.0])
        return (customer_id, *self.position(), *map(self.or_null, (mean, std, rate)))

    def transaction(self) -> tuple:
        day = self.choice(_DAYS)
        second = self.choice(_SECONDS)
        amount = self.choice(
            [self.choice(_AMOUNTS), self.uniform(1, 90), self.uniform(1, 90)]
        )
        timestamp = make_timestamp(day, second + self.choice([0, 0, 0, 0, -10_800]))
        values = (timestamp, self.party(), self.party(), amount, second, day)
        return (
            *map(self.or_null, values),
            min(day, 190) + self.choice([-1, 0, 0, 0, 1, 7, 8, 60]),
        )

    def report(self) -> tuple:
        day = self.choice([1, 2, 15, 16, 29, 30, 58, 64, 115, 128, 145, 182_000])
        values = (self.party(), self.party(), day)
        return (*map(self.or_null, values), min(day, 190) + self.choice([0, 2, 5, 60]))

    def update(self, update_id: int) -> tuple:
        timestamp = make_timestamp(self.choice(_DAYS), self.choice([600, 3_600]))
        return (
            update_id,
            self.party(),
            *self.position(),
            self.random() < 0.2,
            timestamp,
        )

    def payment_lines(self, transactions: list[tuple]) -> list[tuple]:
        # Synthetic test input, deliberately malformed.
        malformed = ["", " ", "NaN", "Infinity", "1e999", "4.5"]
        malformed += ["１２", "9" * 20, "1d", "0x1", "+", "\t1"]
        lines = [
            None,
            "",
            "   ",
            ",,,,,",
            "a,b,c,d,e,f",
            "2022-02-30T00:00:00.000Z,1,1,1,1,1",
        ]
        for row in transactions[:150] + [self.transaction() for _ in range(150)]:
            timestamp = row[0] and row[0].strftime("%Y-%m-%dT%H:%M:%S.000")
            zone = self.choice(["Z", "+00:00", "-03:30"])
            fields = [
                f"{timestamp}{zone}",
                *("" if v is None else str(v) for v in row[1:6]),
            ]
            if self.random() < 0.2:
                fields[self.randrange(6)] = self.choice(malformed)
            lines.append(
                self.choice([",", " , "]).join(fields) + self.choice([""] * 9 + [",0"])
            )
        lines += self.choices(lines, k=60)
        return [(3 * i, f"file-{i % 4}", text) for i, text in enumerate(lines)]

    def report_lines(self) -> list[tuple]:
        # Synthetic test input, deliberately malformed.
        headers = [
            "ter_1,ter_2,day",
            " DAY , Cust_2,cust_1",
            "ter_2,day,ter_1",
            None,
            "",
            "1,2,3",
        ]
        headers += [
            "ter_1,cust_2,day",
            "ter_1,ter_1,day",
            "ter_1,ter_2,day,",
            "ter_1;ter_2;day",
        ]
        fields = [
            "",
            " 5 ",
            "+6",
            "-7",
            "007",
            str(2**31),
            str(2**63 - 1),
            str(2**63),
            "x",
            "５",
        ]
        lines = list(enumerate(headers))
        for _ in range(400):
            text = ",".join(
                self.choices(fields, [3] * 7 + [1] * 3, k=self.choice([2, 3, 3, 3, 4]))
            )
            file_no = self.choice([0, self.randrange(3), self.randrange(len(headers))])
            lines.append(
                (file_no, text if self.random() < 0.9 else self.choice(headers))
            )
        return [
            (i - 5, f"list-{file_no}", text) for i, (file_no, text) in enumerate(lines)
        ]
