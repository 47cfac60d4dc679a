"""Generate a small synthetic book dominated by edge cases.

Values are drawn from short lists, so ties, duplicates and boundary values are frequent. Keys are skewed:
one account has a third of the facts and one debtor a third of the accounts. Every nullable column is
often null.
"""

import random
from datetime import date, timedelta

from duebook.domain import CLOSED_STATUSES, CONTACT_OUTCOMES, OPEN_STATUSES
from duebook.schemas import DATE, MONEY, DOUBLE, RAW_FEEDS, LONG

HOT_ACCOUNT = "ACC00000001"

_MALFORMED_IDS = [
    " acc2",
    "ACC3 ",
    "4",
    "ACC0000000005",
    "ACC123456789012345678901",
    "000",
    "ACC",
    "",
    "ACC6\n",
    "٧",
]
_AMOUNTS = [
    "100",
    "100",
    "250.50",
    "0.01",
    "49.99",
    "1000",
    "1000.05",
    "33.33",
    "0",
    "-20",
    "98765432109.87",
]
_DISCOUNTS = [
    0.3,
    0.5,
    0.7,
    1.0,
    0.0,
    -0.0,
    0.301,
    0.25,
    0.75,
    0.125,
    35.0,
    -0.1,
    float("nan"),
    float("inf"),
]
_BOUNDARY_DATES = [
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2025, 7, 1),
    date(2026, 1, 1),
    date(2026, 5, 1),
    date(2026, 6, 1),
]
_DAY_OFFSETS = [-31, -30, -15, -14, -8, -7, -1, 0, 0, 1, 6, 7]

# Raw field values for the landing CSV lines, some intentionally malformed.
_NUMBER_STRINGS = [
    "100",
    "12.345",
    "0.005",
    "-0.005",
    "0.004",
    "7",
    '"8.50"',
    "999999999999999.995",
    "NA",
    "",
]
_INVALID_NUMBER_STRINGS = ["1e3", " 5", "5.", "+5", "1234567890123456", "R5", "NaN"]
_DATE_STRINGS = ["2026-06-01", "2024-02-29", '"2026-06-30"', "0001-01-01", "null", '""']
_INVALID_DATE_STRINGS = [
    "2026-02-29",
    "2026-6-1",
    "2026-06-01 ",
    "0000-01-01",
    "01/06/2026",
]
_TEXT_STRINGS = [
    "A1",
    "A2",
    "A3",
    '"A1"',
    "a1",
    " A1",
    '"NA"',
    "",
    '"x, ""y"""',
    '""""',
    "né",
    "NULL",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values, null_probability=0.08):
        return None if self.random() < null_probability else self.choice(list(values))

    def skewed(self, hot_key, other_keys):
        return hot_key if self.random() < 1 / 3 else self.maybe(other_keys, 0.04)

    def account_id(self):
        return self.skewed(
            HOT_ACCOUNT,
            [f"ACC{number:08d}" for number in range(2, 110)] + _MALFORMED_IDS,
        )

    def some_day(self):
        return self.choice(_BOUNDARY_DATES) + timedelta(self.choice(_DAY_OFFSETS))

    def day(self):
        return self.maybe(
            [self.some_day()] * 20 + [date(2000, 1, 1), date(2049, 12, 31)]
        )

    def after(self, base_date, day_offsets):
        return (base_date or self.some_day()) + timedelta(self.choice(day_offsets))

    def account(self):
        return {
            "account_id": self.account_id(),
            "debtor_id": self.skewed(
                "DBT1", [f"DBT{number}" for number in range(2, 400)] + [HOT_ACCOUNT]
            ),
            "original_creditor": self.maybe(["Café", "Café", 'A, "B"', "Z", "z "]),
            "original_balance": self.maybe(_AMOUNTS),
            "current_balance": self.maybe(_AMOUNTS),
            "placement_date": self.day(),
            "days_overdue": self.maybe([-1, 30, 400]),
            "debt_age_bucket": self.maybe(
                ["0-30", "31-60", "91–180", "365+", "no_update"]
            ),
            "status": self.maybe([*OPEN_STATUSES * 2, *CLOSED_STATUSES, "Active"]),
            "assigned_agent": self.maybe(
                ["G1", "G1", "G2", "g2", "G3", "G4", "Ｇ", "\U0001d406"]
            ),
        }

    def facts(self, count, id_column, date_column, generate_fields):
        rows = []
        for _ in range(count):
            event_date = self.day()
            row = {
                id_column: self.maybe([f"X{number}" for number in range(count // 2)]),
                "account_id": self.account_id(),
                date_column: event_date,
                "landed_date": self.after(event_date, [0, 0, 0, 1, 7, 8, 45, -1]),
            }
            rows += [row | generate_fields(event_date)] * self.choice([1] * 12 + [2, 3])
        return rows

    def field_text(self, data_type):
        if data_type == DATE:
            return self.choice(_DATE_STRINGS * 6 + _INVALID_DATE_STRINGS)
        if data_type == LONG:
            return self.choice(["30", "-4", "007", "NA"] * 5 + ["1.0"])
        if data_type in (MONEY, DOUBLE):
            return self.choice(_NUMBER_STRINGS * 6 + _INVALID_NUMBER_STRINGS)
        return self.choice(_TEXT_STRINGS)

    def csv_file(self, feed, layout):
        columns = [(column.name, column.dataType) for column in feed.business_fields]
        if layout == "shuffled":
            self.shuffle(columns)
        extra_columns = {
            "wider": [("remark", None), ("fee_amount", MONEY), ("", None)],
            "twice": [(name, None) for name, _ in columns],
        }
        columns = (
            columns[:-2]
            if layout == "narrower"
            else columns + extra_columns.get(layout, [])
        )
        header = ",".join(
            f'"{name}"' if layout == "narrower" else name for name, _ in columns
        )
        lines = ['"' + header if layout == "broken" else header]
        for _ in range(0 if layout == "bare" else 120 if layout == "long" else 15):
            line = ",".join(self.field_text(data_type) for _, data_type in columns)
            malformed_lines = [
                "",
                line + ",x",
                line[:-3],
                '"' + line,
                line + 'a"b',
                line.replace(",", ";"),
            ]
            lines.append(self.choice([line] * 20 + malformed_lines))
        return lines


def _generate_landing_lines(rng: _RandomDataGenerator) -> list[dict]:
    layouts = ["plain", "shuffled", "wider", "narrower", "twice", "broken", "bare"]
    files = [(feed.name, feed, layout) for feed in RAW_FEEDS for layout in layouts]
    files += [("payments", RAW_FEEDS[4], "long"), ("refunds", RAW_FEEDS[4], "plain")]
    return [
        {
            "file_name": f"{name}_{layout}.csv",
            "feed": name,
            "line_no": 3 + 2 * index,
            "line_text": line,
        }
        for name, feed, layout in files
        for index, line in enumerate(rng.csv_file(feed, layout))
    ]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight feeds, keyed by feed name."""
    rng = _RandomDataGenerator(seed)

    def generate_debtor():
        return {
            "debtor_id": rng.maybe([f"DBT{number}" for number in range(1, 300)]),
            "region": rng.maybe(["North", "north", "South"]),
            "age_band": rng.maybe(["18-25", "65+"]),
            "employment_status": rng.maybe(["employed", "pensioner"]),
        }

    def generate_activity_fields(_):
        return {
            "agent_id": rng.maybe(["G1", "G2", "G9"]),
            "channel": rng.maybe(["call", "sms", "SMS"]),
            "outcome": rng.maybe(
                [*CONTACT_OUTCOMES, *["promise_to_pay"] * 4, 'said "later",\nhung up']
            ),
        }

    def generate_ptp_fields(created_date):
        return {
            "promised_date": rng.maybe(
                [rng.after(created_date, [-1, 0, 1, 7, 14, 30, 400])]
            ),
            "promised_amount": rng.maybe(_AMOUNTS),
            "status": rng.maybe(
                ["kept", "kept", "broken", "broken", "broken", "pending", "Kept"]
            ),
        }

    def generate_payment_fields(_):
        return {
            "amount": rng.maybe(_AMOUNTS),
            "payment_method": rng.maybe(["EFT", "eft"]),
        }

    def generate_settlement_fields(_):
        return {
            "original_balance": rng.maybe(_AMOUNTS),
            "settled_amount": rng.maybe(_AMOUNTS),
            "discount_pct": rng.maybe(_DISCOUNTS),
            "approved_by": rng.maybe(["M1", "M1", "M2", "M3"]),
        }

    def generate_account_update():
        return rng.account() | {
            "extract_date": rng.after(date(2026, 6, 1), [-7, 0, 7, 14, 21, 28])
        }

    lines = _generate_landing_lines(rng)
    rng.shuffle(lines)
    updates = [generate_account_update() for _ in range(300)]
    redelivered = [
        row | {"extract_date": rng.after(row["extract_date"], [0, 3, 7])}
        for row in updates[::4]
    ]
    return {
        "debtors": [generate_debtor() for _ in range(300)],
        "accounts": [
            rng.account() | {"src_order": order}
            for order in rng.sample(range(-50, 900), 330)
        ],
        "collection_activities": rng.facts(
            900, "activity_id", "activity_date", generate_activity_fields
        ),
        "ptps": rng.facts(600, "ptp_id", "created_date", generate_ptp_fields),
        "payments": rng.facts(
            600, "payment_id", "payment_date", generate_payment_fields
        ),
        "settlements": rng.facts(
            120, "settlement_id", "settlement_date", generate_settlement_fields
        ),
        "account_updates": updates + redelivered,
        "landing_lines": lines,
    }
