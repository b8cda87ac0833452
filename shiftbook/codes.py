"""Codes, labels and rule tables of the attendance rules.

These values are part of the feed's meaning: the roster and punch exports, the
lookup dictionaries and downstream reports all use them, so they are stated
here once and passed to the operators as defaults.
"""

from __future__ import annotations

# Status written when a person is marked present.
PRESENT = "O"
PRESENT_REASON = "Obecny"
PRESENT_CODE = "700"

# Absence code meaning "no absence recorded".
NO_ABSENCE = "0"

# Derived absence codes: union duty, presumed present, day off.
UNION_DUTY_CODE = "701"
PRESUMED_CODE = "702"
DAY_OFF_CODE = "703"

# Day off: presence and reason labels, and the rota codes that mark one.
DAY_OFF = "W"
DAY_OFF_REASON = "Z_WOLNE"
DAY_OFF_SCHEDULES = ("900", "901", "902")
DAY_OFF_SCHEDULE_PREFIX = "90"

# Union duty: reason and area labels, plants and cost-centre prefix it covers.
UNION_REASON = "Zwiazki"
UNION_AREA = "ZWIAZKI"
UNION_PLANTS = ("158", "175")
UNION_COST_CENTER_PREFIX = "3"

# Cost centres whose unexplained staff are presumed present.
PRESUMED_COST_CENTER_PREFIX = "99"

# Rota code of staff who are always present.
ALWAYS_PRESENT_SCHEDULE = "888"

# Office staff at these plants are presumed present when unexplained.
OFFICE_PLANTS = ("158", "175")

# Worker class by roster worker type; any other non-null type is office staff.
WORKER_CLASS_BY_TYPE = {"1": "POSR.PROD.", "2": "BEZP.PROD."}
OFFICE_CLASS = "PRAC.UMYS."
DIRECT_CLASS = "BEZP.PROD."

# Shift notes.
SWAP_NOTE = "ZAMIANA ZMIAN"
OTHER_SHIFT_NOTE = "INNA ZMIANA"

# Delegation kinds: the shift swap, and the transfers that do not exempt a
# person from shift inference when the unit stays the same.
SWAP_KIND = "ZAMIANA ZMIAN"
NON_EXEMPT_TRANSFER_KINDS = ("POMIEDZY KZT", "DO KZO", "DO KZT")

# Hour before which a clock-in on a day-off rota counts as shift one.
DAY_OFF_SHIFT_HOUR_LIMIT = 13
DAY_OFF_SHIFT = "1"

# Plant-specific area labels applied after every other rule.
PLANT_AREA_OVERRIDES = {"175": "BUD.TL."}

# Next-morning exits before this clock close an overnight shift.
OVERNIGHT_EXIT_BEFORE = "10:00"

# Shift inference from the clock-in hour: (scheduled shift, hour, new shift,
# guarded). Guarded entries fire only for rows without a shift note and
# without an exempting delegation. Shift 3 at hour 22 is guarded while
# shift 2 at hour 22 is not listed.
SHIFT_INFERENCE_RULES = (
    ("2", "05", "1", False),
    ("2", "06", "1", True),
    ("3", "05", "1", False),
    ("3", "06", "1", True),
    ("1", "13", "2", False),
    ("1", "14", "2", True),
    ("3", "13", "2", False),
    ("3", "14", "2", True),
    ("1", "21", "3", False),
    ("1", "22", "3", True),
    ("2", "21", "3", False),
    ("3", "22", "3", True),
)

# Charsets of the two halves of a roster name: surname, then first name.
SURNAME_CHARSET = "cp1250"
FIRST_NAME_CHARSET = "iso8859_2"

# Fixed-width layouts, as 0-based byte offsets and widths.
PUNCH_MIN_BYTES = 25
ROSTER_MIN_BYTES = 68
SKIP_MAX_BYTES = 5
