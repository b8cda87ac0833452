"""Hand-worked cases of the daily derivation: rule precedence, nulls and delegations."""

import datetime as dt

import pytest

from shiftbook import schemas
from shiftbook.operators import delegations as deleg
from shiftbook.plans.attendance import Lookups, derive

DAY = dt.date(2024, 1, 31)

# Staff, codes and delegations below are made up for the test.
DEFAULT = dict(full_name="X Y", cost_center="100001", worker_type="2", schedule_code="101", plant="100", absence_code="0")

# (employee, roster overrides, punches as (clock, direction), expected presence, reason, code, shift, note)
CASES = [
    (1, {}, [], None, None, "0", "1", None),
    (2, {}, [("05:45", 0)], "O", "Obecny", "700", "1", None),
    (3, {}, [("14:00", 1)], None, None, "0", "1", None),
    (4, {"absence_code": "010"}, [], "N", "Leave", "010", "1", None),
    (5, {"absence_code": "010"}, [("07:00", 0)], "O", "Obecny", "700", "1", None),
    (6, {"absence_code": "099"}, [], None, None, "099", "1", None),
    (7, {"schedule_code": "900"}, [], "W", "Z_WOLNE", "703", "1", None),
    (8, {"schedule_code": "901"}, [], "W", "Z_WOLNE", "703", "2", None),
    (9, {"schedule_code": "901"}, [("08:00", 0)], "O", "Obecny", "700", "1", None),
    (10, {"plant": "158", "cost_center": "300002", "absence_code": "010"}, [], "O", "Zwiazki", "701", "1", None),
    (11, {"plant": "175", "cost_center": "300002", "absence_code": "010"}, [], "O", "Zwiazki", "701", "1", None),
    (12, {"cost_center": "990001"}, [], "O", "Obecny", "702", "1", None),
    (13, {"schedule_code": "888", "absence_code": "010"}, [], "O", "Obecny", "700", None, None),
    (14, {"plant": "158", "worker_type": "3"}, [], "O", "Obecny", "700", "1", None),
    (15, {}, [("06:10", 0)], "O", "Obecny", "700", "2", "ZAMIANA ZMIAN"),
    (16, {}, [("05:50", 0)], "O", "Obecny", "700", "1", "INNA ZMIANA"),
    (17, {"schedule_code": "102"}, [("06:10", 0)], "O", "Obecny", "700", "1", "INNA ZMIANA"),
    (18, {"schedule_code": "102"}, [("06:10", 0)], "O", "Obecny", "700", "2", None),
    (19, {"schedule_code": "102"}, [("22:05", 0)], "O", "Obecny", "700", "2", None),
    (20, {"schedule_code": "103"}, [("22:05", 0)], "O", "Obecny", "700", "3", "INNA ZMIANA"),
]


@pytest.fixture(scope="module")
def derived(spark):
    roster = [
        dict(DEFAULT, **over, employee_id=emp, work_date=DAY, path="r", line_no=emp, file_seq=1)
        for emp, over, *_ in CASES
    ]
    roster_df = spark.createDataFrame(roster, schemas.ROSTER)
    punches = [
        (emp, DAY, 2024, 1, clock, direction, 2) for emp, _, plist, *_ in CASES for clock, direction in plist
    ]
    punch_df = spark.createDataFrame(punches, schemas.PUNCH)
    areas = spark.createDataFrame(
        [("100001", "HALA", "Z1"), ("300002", "BIURO", "Z2"), ("990001", "MAG", "Z3")], schemas.AREA_MAP
    )
    absences = spark.createDataFrame(
        [("010", "Leave", "N"), ("020", "Business trip", "O")], schemas.ABSENCE_CODES
    )
    shifts = spark.createDataFrame(
        [("101", "1"), ("102", "2"), ("103", "3"), ("901", "2"), ("930", "1")], schemas.SCHEDULE_CODES
    )
    swap = dict(valid_from=DAY - dt.timedelta(days=3), valid_to=DAY, kind="ZAMIANA ZMIAN", swap_shift="2", quantity=4, unit="A", previous_unit="A")
    delegs = spark.createDataFrame(
        [
            dict(swap, employee_id=15),
            dict(swap, employee_id=16),
            dict(employee_id=18, valid_from=DAY, valid_to=DAY, kind="DO KZO", swap_shift=None, quantity=1, unit="B", previous_unit="A"),
        ],
        schemas.DELEGATIONS,
    )
    refs = Lookups(areas, absences, shifts, delegs)
    rows = derive(roster_df, punch_df, refs)
    return {r["employee_id"]: r for r in rows.collect()}, rows, refs


@pytest.mark.parametrize("case", CASES, ids=[f"G{c[0]}" for c in CASES])
def test_golden_case(derived, case):
    rows, _, _ = derived
    emp, _, _, presence, reason, code, shift, note = case
    r = rows[emp]
    assert (r["presence"], r["reason"], r["absence_code"], r["shift"], r["shift_note"]) == (presence, reason, code, shift, note)


def test_union_duty_area_and_plant_override(derived):
    rows, _, _ = derived
    assert rows[10]["area"] == "ZWIAZKI"
    assert rows[11]["area"] == "BUD.TL."
    assert rows[3]["clock_out"] is None
    assert rows[15]["swap_quantity"] == 4


def test_exemptions_list_direct_staff_with_posting(derived):
    _, rows, refs = derived
    exempt = {(r["employee_id"], r["work_date"]) for r in deleg.delegation_exemptions(rows, refs.delegations).collect()}
    assert exempt == {(18, DAY)}


def test_one_row_per_seeded_row_and_no_python_udf(derived):
    _, rows, _ = derived
    assert rows.count() == len(CASES)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
