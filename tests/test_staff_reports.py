"""Occupancy, rest, staff history, lookup gaps, punch outcomes and inbox state against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from shiftbook.operators import stays
from tests.helpers import assert_same, rows_of
from tests.model import hhmm, read

DAY = dt.timedelta(days=1)
EPOCH = dt.date(1970, 1, 1)


def brute_stays(punches):
    """(employee, date, first minute, minute after the last) of every stay."""
    people, found = defaultdict(set), set()
    for p in punches:
        if p["direction"] in (0, 1):
            clock = hhmm(p["clock"])
            minute = (p["work_date"] - EPOCH).days * 1440 + int(clock[:2]) * 60 + int(clock[3:])
            people[p["employee_id"]].add((minute, p["direction"] == 0))
    for person, own in people.items():
        for (a, entry), (b, next_entry) in zip(sorted(own), sorted(own)[1:]):
            if entry and not next_entry and (b // 1440 == a // 1440 or (b // 1440 == a // 1440 + 1 and b % 1440 < 600)):
                found.add((person, EPOCH + a // 1440 * DAY, a, b))
    return found


def brute_occupancy(found, roster):
    plants, minutes = defaultdict(set), defaultdict(set)
    for r in roster:
        plants[r["employee_id"], r["work_date"]].add(r["plant"])
    for person, day, a, b in found:
        for plant in plants.get((person, day), {None}):
            for minute in range(a, b):
                minutes[plant, minute].add(person)
    hours, peak = defaultdict(set), Counter()
    for (plant, minute), people in minutes.items():
        hours[plant, minute // 60] |= people
        peak[plant, minute // 60] = max(peak[plant, minute // 60], len(people))
    return Counter((p, EPOCH + h // 24 * DAY, h % 24, len(people), peak[p, h]) for (p, h), people in hours.items())


def brute_rest(found):
    out, people = Counter(), defaultdict(list)
    for person, day, a, b in sorted(found, key=lambda s: s[2]):
        people[person].append((a, b, day))
    for person, own in people.items():
        for day in {d for _, _, d in own}:
            start = min(a for a, _, d in own if d == day)
            rest, free = 0, start
            for a, b, _ in own:
                if b > start and a < start + 1440:
                    rest, free = max(rest, a - free), b
            rest = max(rest, start + 1440 - free)
            if rest < 660:
                out[person, day, f"{start % 1440 // 60:02d}:{start % 60:02d}", rest] += 1
    return out


def test_short_rests_of_made_up_shifts(spark):
    day = dt.date(2024, 2, 28)
    rows = [(1, 0, "2200", 0), (1, 1, "0600", 1), (1, 1, "1400", 0), (1, 1, "2200", 1), (2, 0, "0600", 0), (2, 0, "1400", 1),
            (2, 0, "2000", 0), (2, 1, "0100", 1), (3, 0, "0000", 0), (3, 0, "2359", 1), (3, 1, "0000", 0), (3, 1, "0001", 1)]
    punches = [dict(employee_id=e, work_date=day + d * DAY, clock=c, direction=k) for e, d, c, k in rows]
    frame = spark.createDataFrame(punches, "employee_id int, work_date date, clock string, direction int")
    expected = brute_rest(brute_stays(punches))
    assert len(expected) > 2
    assert_same(rows_of(stays.rest_breaches(stays.stays(frame))), expected)
    plants = spark.createDataFrame([(1, day, "A"), (1, day, "B"), (2, day, "A")], "employee_id int, work_date date, plant string")
    roster = [r.asDict() for r in plants.collect()]
    assert_same(rows_of(stays.site_occupancy(stays.stays(frame), plants)), brute_occupancy(brute_stays(punches), roster))
