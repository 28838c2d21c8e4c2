"""Golden dataset of twelve bookings, small enough to verify every report by hand.

All rows are synthetic. The wait times are -1, 0, 7, 8, 14, 15, 30 and 31 days.
Prescription 1 has two payments, 2 is shared by two bookings, 3 is unpaid, 4 has an undated payment
and 5 has no items.
"""

GOLDEN = {
    "calendar": [
        (1, 1, 1, 2023),
        (2, 8, 1, 2023),
        (3, 9, 1, 2023),
        (4, 15, 1, 2023),
        (5, 16, 1, 2023),
        (6, 31, 1, 2023),
        (7, 1, 2, 2023),
        (8, 10, 4, 2023),
        (9, 10, 1, 2024),
        (10, 15, 6, 1980),
    ],
    "facility": [(1, 1, "Central"), (2, 2, "Annex"), (3, 2, "Outpost")],
    "specialty": [(1, "Cardio"), (2, "Pedia"), (3, "Trauma")],
    "doctor_specialty": [(1, 10, 1), (2, 20, 1), (3, 20, 2), (4, 10, 1), (5, 30, 3)],
    "patient": [
        (100, 1, "Patient", "One", 10, True),
        (200, 2, "Patient", "Two", 10, False),
        (300, None, "Patient", "Three", None, None),
    ],
    "cancellation_reason": [(1, "Personal"), (2, "Schedule"), (3, "Weather")],
    "medication": [(1, "MedA", 150), (2, "MedB", 40), (3, "MedC", None)],
    "prescription": [(1, 2), (2, 8), (3, 9), (4, 3), (5, 7)],
    "prescription_item": [
        (1, 1, 1, 100),
        (2, 1, 2, 50),
        (3, 2, 1, 125),
        (4, 3, 3, 30),
        (5, 4, 2, 45),
        (6, 4, None, 10),
    ],
    "payment": [(1, 1, 7, 60), (2, 1, 8, 40), (3, 2, 9, 125), (4, 4, None, 20)],
    "appointment": [
        (1, 100, 1, 1, 2, 2, 1, None, 1, "Atendido", "09:00:00-03", "09:20:00-03"),
        (2, 200, 3, 2, 3, 3, 1, None, 4, "Atendido"),
        (3, 100, 2, 1, 8, 8, 8, None, 2, "Atendido"),
        (4, 100, 3, 1, 9, 9, 8, None, 3, "Atendido"),
        (5, 100, 1, 1, 4, None, 1, None, None, "Ausente"),
        (6, 200, 1, 1, 5, None, 1, None, None, "AUSENTE"),
        (7, 300, 2, 2, 6, None, 1, None, None, "ausente"),
        (8, 200, 3, 2, 7, None, 1, 1, None, "Cancelado"),
        (9, 100, 1, 1, 2, None, 3, 1, None, "Cancelado"),
        (10, 200, 3, 3, 9, None, None, 2, None, "Cancelado"),
        (11, None, None, 3, 7, None, 7, None, None, "Cancelado"),
        (12, 100, 3, 2, 8, 8, 8, None, 2, "ATENDIDO"),
    ],
}


def golden_with_upserts(**upserts: list) -> dict[str, list]:
    """Return the golden tables with the given rows upserted by primary key."""
    tables = dict(GOLDEN, intake=upserts.pop("intake", []))
    for name, rows in upserts.items():
        tables[name] = list({row[0]: row for row in [*GOLDEN[name], *rows]}.values())
    return tables
