"""Generate a random warehouse covering the edge cases that the schema allows.

All names, document numbers and malformed lines are synthetic. Values come from small pools, so ties
and duplicates are common. Each foreign key is skewed, with one hot key in about a third of rows.
"""

import datetime
import random

from clinilake.schema import TABLES
from tests.support.building import make_calendar_rows

NAMES = [
    "Norte",
    "Norte",
    "norte",
    "Norte ",
    " Sur",
    "",
    None,
    "Niño",
    "Niño",
    'a,"b"',
    "\\N",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "NULL",
    "\U0001f3e5",
    "\uff5e",
    "x" * 3000,
]
_STATUSES = [
    *["Atendido"] * 8,
    *["Ausente"] * 3,
    *["Cancelado"] * 5,
    "AUSENTE",
    "ausente",
    "ATENDIDO",
    " Ausente",
    "Cancelado ",
    "Atendido\t",
    "Pendiente",
    "",
    None,
]
_BAD_TIMES = [
    None,
    "",
    "24:00:00-03",
    "9:30:00-03",
    "09:30:00-16",
    "09:30:00-03\n",
    "09:30:00",
]
_BAD_FIELDS = [
    " 1",
    "1.0",
    "\u0661",
    "9223372036854775808",
    "2147483648",
    "yes",
    "-",
    "1\n",
    "a|b",
]
_PRICES = [
    *[100, 100, 120, 300, 301, 33, 34, 900] * 3,
    None,
    0,
    -100,
    70_000,
    2**31 - 1,
]
_FIRST_NAMES = [
    "Ana",
    "ANA ",
    " ana",
    "Anna",
    "Aná",
    "An",
    "Ena",
    "A",
    "Jo\U0001f600",
    " ",
    None,
]
_LAST_NAMES = [
    "Paz",
    "paz",
    "Pas",
    "Pazos",
    "Pa z",
    "P",
    "Zap",
    "Paz" * 200,
    "Paz" * 200 + "s",
    "",
]

_DAYS = make_calendar_rows("2022-12-20", 760)
_DUPLICATE_DAYS = [(-1 - date_id, *parts) for date_id, *parts in _DAYS[::40]]
_INCOMPLETE_DAYS = [
    (900, None, 3, 2024),
    (901, 5, None, 2024),
    (902, 5, 3, None),
    (903,),
]
_EDGE_CASE_DAYS = [
    (910, 30, 2, 2023),
    (911, 1, 13, 2023),
    (912, 1, 1, 0),
    (913, 1, 1, 10_000),
    (920, 1, 1, 1900),
    (921, 31, 12, 1969),
    (922, 1, 1, 1),
    (923, 1, 6, 2010),
    (924, 1, 6, 1985),
]


class _TableGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        row_counts = {
            "patient": 150,
            "prescription": 500,
            "doctor_specialty": 30,
            "medication": 25,
        }
        row_counts |= {
            "appointment": 6000,
            "prescription_item": 1200,
            "payment": 5000,
            "doctor": 12,
        }
        self.keys = {
            name: self._keys(row_counts.get(name, len(NAMES))) for name in TABLES
        }
        self.keys["patient"][1:21] = range(-10, 10)
        self.keys["calendar"] = [row[0] for row in (*_DAYS, *_DUPLICATE_DAYS)]
        self.new_keys = {name: self._keys(25) for name in TABLES}

    def _keys(self, count: int) -> list[int]:
        upper_bounds = [10**3, 10**5, 10**7, 2**62]
        magnitudes = (
            self.randrange(10, self.choice(upper_bounds)) for _ in range(count * 2)
        )
        keys = {magnitude * self.choice([1, 1, -1]) for magnitude in magnitudes}
        return self.sample(sorted(keys), count)

    def link(self, table: str):
        keys = self.keys[table]
        random_value = self.random()
        if random_value < 0.35:
            return keys[0]
        if random_value < 0.42:
            return self.choice(
                [None, None, 2**62 + 1, self.choice(self.new_keys[table])]
            )
        if table == "calendar":
            hot_date_ids = [*keys[:20], *keys[365:385], *keys[435:455]]
            return self.choice(
                [*hot_date_ids, *keys[::7], *[row[0] for row in _INCOMPLETE_DAYS]]
            )
        return self.choice(keys)

    def time(self):
        if self.random() < 0.08:
            return self.choice(_BAD_TIMES)
        minute, second = self.choice(
            [(0, 0), (0, 1), (9, 59), (10, 0), (30, 0), (55, 0)]
        )
        offset = self.choice(["-03", "-03", "+00", "-00", "+15"])
        return (
            f"{self.choice([0, 2, 9, 10, 12, 23]):02}:{minute:02}:{second:02}{offset}"
        )

    def value(self, table: str, column: str):
        spec = TABLES[table]
        if column in ("birth_date_id", "attended_date_id") and self.random() < 0.4:
            return self.choice(_EDGE_CASE_DAYS)[0]
        if column in spec.links or column.endswith("date_id"):
            return self.link(spec.links.get(column, "calendar"))
        if spec.columns[column] == "time":
            return self.time()
        pools_by_column = {
            "status": _STATUSES,
            "first_name": _FIRST_NAMES,
            "last_name": _LAST_NAMES,
        }
        pools_by_type = {
            "int": _PRICES,
            "boolean": [True, True, False, None],
            "string": NAMES,
        }
        return self.choice(
            pools_by_column.get(column) or pools_by_type[spec.columns[column]]
        )

    def row(self, table: str, key) -> tuple:
        return (
            key,
            *[self.value(table, column) for column in list(TABLES[table].columns)[1:]],
        )

    def stored(self, table: str) -> list[tuple]:
        rows: list[tuple] = []
        for key in self.keys[table]:
            if rows and self.random() < 0.1:
                rows.append((key, *self.choice(rows[:5])[1:]))
            else:
                rows.append(self.row(table, key))
        return rows

    def line(self, table: str):
        key = self.choice(
            [None, self.link(table), *self.sample(self.new_keys[table], 2)]
        )
        fields = ["" if value is None else str(value) for value in self.row(table, key)]
        if self.random() < 0.1 and fields[0].isdigit():
            fields[0] = self.choice(["+", "0" * 30]) + fields[0]
        if self.random() < 0.08:
            fields[self.randrange(len(fields))] = self.choice(_BAD_FIELDS)
        return self.choice(["|".join(fields)] * 40 + [None, "", "|".join(fields[:-1])])

    def message(
        self, message_id: int, table: str | None, change_kind: str | None, raw_line
    ) -> tuple:
        sent_at = datetime.datetime(2025, self.randint(1, 3), 10, 2, 30)
        delay_hours = self.choice(
            [0, 1, -5, 23, 24, 24.001, 25, 24 * self.randrange(800), None]
        )
        changed_at = (
            None
            if delay_hours is None
            else sent_at - datetime.timedelta(hours=delay_hours)
        )
        batch_id = self.choice([0, self.randrange(400), self.randrange(400)])
        return (
            message_id,
            batch_id,
            self.link("facility"),
            sent_at,
            changed_at,
            table,
            change_kind,
            raw_line,
        )

    def intake(self) -> list[tuple]:
        messages = []
        for message_id in self._keys(1500):
            table = self.choice([*TABLES, *["appointment", "patient"] * 4])
            change_kind = self.choice(
                [*["insert"] * 6, *["update", "delete"] * 2, "Insert", None]
            )
            target_table = self.choice(
                [table] * 30 + [None, "", table.upper(), "../elsewhere"]
            )
            messages.append(
                self.message(message_id, target_table, change_kind, self.line(table))
            )
        messages += self.sample(messages, 200) + messages[:1] * 800
        self.shuffle(messages)
        return messages


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _TableGenerator(seed)
    tables = {name: generator.stored(name) for name in TABLES if name != "calendar"}
    calendar = [*_DAYS, *_DUPLICATE_DAYS, *_INCOMPLETE_DAYS, *_EDGE_CASE_DAYS]
    return {**tables, "calendar": calendar, "intake": generator.intake()}
