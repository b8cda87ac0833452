"""A row-at-a-time model of the engine in plain Python, used as the test oracle.

It re-states each stage directly (loops, dicts, sequential rule application)
so that the Spark plans can be checked against an independent version on
small tables.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def strip(raw: bytes) -> bytes:
    if raw.endswith(b"\n"):
        raw = raw[:-1]
    if raw.endswith(b"\r"):
        raw = raw[:-1]
    return raw


def digits(b: bytes) -> bool:
    return len(b) > 0 and all(0x30 <= c <= 0x39 for c in b)


def real_date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_punch(content: bytes):
    if len(content) < 25:
        return "short", None
    if not (digits(content[7:12]) and digits(content[13:25])):
        return "bad_number", None
    day = real_date(2000 + int(content[13:15]), int(content[15:17]), int(content[17:19]))
    if day is None:
        return "bad_date", None
    hh, mm = int(content[19:21]), int(content[21:23])
    if hh > 23 or mm > 59:
        return "bad_clock", None
    return None, dict(
        employee_id=int(content[7:12]),
        work_date=day,
        year=day.year,
        month=day.month,
        clock=content[19:23].decode("ascii"),
        direction=int(content[23:25]),
    )


def name_of(field: bytes) -> str:
    pieces = field.split(b" ")
    surname = pieces[0].decode("cp1250", errors="replace").replace("'", " ")
    first = pieces[1].decode("iso8859_2").replace("'", " ") if len(pieces) > 1 else ""
    return (surname + " " + first).rstrip(" ")


def parse_roster(content: bytes):
    if len(content) < 68:
        return "short", None
    if not digits(content[0:5]):
        return "bad_number", None
    d, m, y = content[50:52], content[53:55], content[56:60]
    day = real_date(int(y), int(m), int(d)) if digits(d) and digits(m) and digits(y) and int(y) >= 1 else None
    if day is None:
        return "bad_date", None
    code = content[46:49].decode("latin-1").strip(" ")
    return None, dict(
        employee_id=int(content[0:5]),
        full_name=name_of(content[6:36]),
        cost_center=content[37:43].decode("latin-1").rstrip(" "),
        worker_type=content[44:45].decode("latin-1").rstrip(" "),
        schedule_code=content[61:64].decode("latin-1").rstrip(" "),
        work_date=day,
        absence_code=code if digits(code.encode("latin-1")) else "0",
        plant=content[65:68].decode("latin-1").rstrip(" "),
    )


def hhmm(clock):
    if clock is not None and 1 <= len(clock) <= 4 and clock.isdigit() and clock.isascii():
        c = clock.rjust(4, "0")
        return c[:2] + ":" + c[2:]
    return clock


ROSTER_FIELDS = ["employee_id", "full_name", "cost_center", "worker_type", "schedule_code", "work_date", "plant", "absence_code"]


def sort_key(t):
    # Nulls lowest, then code-point order.
    return tuple((0, "") if v is None else (1, v) for v in t)


def seed(roster):
    rows = {tuple(r[c] for c in ROSTER_FIELDS) for r in roster}
    out = []
    for t in rows:
        r = dict(zip(ROSTER_FIELDS, t))
        for c in ["clock_in", "clock_out", "month", "year", "shift", "area", "presence", "reason", "worker_class", "shift_note", "swap_quantity", "area_code"]:
            r[c] = None
        out.append(r)
    return out


def present(r):
    r.update(presence="O", reason="Obecny", absence_code="700")


def covers(d, day):
    return d["valid_from"] is not None and d["valid_to"] is not None and d["valid_from"] <= day <= d["valid_to"]


def kind_of(d):
    return d["kind"].rstrip(" ").upper() if d["kind"] is not None else None


def repair(rows, late, archive):
    """Entries first, then overnight and same-day exits."""
    def index(punches, direction):
        idx = defaultdict(list)
        for p in punches:
            if p["direction"] == direction:
                idx[(p["employee_id"], p["work_date"])].append(p["clock"])
        return idx
    a_in, l_in, l_out, a_out = index(archive, 0), index(late, 0), index(late, 1), index(archive, 1)
    out = []
    for r in rows:
        r = dict(r)
        k = (r["employee_id"], r["work_date"])
        nk = (r["employee_id"], r["work_date"] + dt.timedelta(days=1))
        r["year"], r["month"] = r["work_date"].year, r["work_date"].month
        if a_in.get(k):
            r["clock_in"] = min(a_in[k])
        if l_in.get(k):
            r.update(clock_in=min(l_in[k]), absence_code="700", presence="O")
        if r["clock_in"] is not None and r["clock_out"] is None:
            lm = [c for c in l_out.get(nk, []) if c < "10:00"]
            am = [c for c in a_out.get(nk, []) if c < "10:00"]
            if lm:
                r["clock_out"] = min(lm)
            elif am:
                r["clock_out"] = min(am)
        if r["clock_in"] is not None and r["clock_out"] is None and l_out.get(k):
            r.update(clock_out=max(l_out[k]), absence_code="700", presence="O")
        out.append(r)
    return out
