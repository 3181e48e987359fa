"""Building small tables for unit tests from a few hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from farebox.sources.schemas import SCHEMAS
from farebox.sources.tables import Tables

D = dt.date
M = Decimal


def frame(spark, name, rows, **defaults):
    """Rows given as dicts; missing columns take ``defaults`` or NULL."""
    cols = [f.name for f in SCHEMAS[name].fields]
    data = [tuple(r.get(c, defaults.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, SCHEMAS[name])


def ticket(ticket_id, trip_id, **kw):
    row = dict(ticket_id=ticket_id, trip_id=trip_id, employee_id=1,
               purchase_date=D(2016, 1, 1), purchase_time=36000,
               boarding_date=D(2016, 1, 1), boarding_time=36000,
               purchase_location_id=1, cabin_type_id=1, final_price=M("10.00"))
    row.update(kw)
    return row


WEEKDAYS = [dict(weekday_id=i + 1, name=n) for i, n in enumerate(
    ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"])]


def tables(spark, **rows) -> Tables:
    """A Tables object over the given rows; unspecified tables are empty
    (weekdays default to the seven named days)."""
    frames = {}
    for name in SCHEMAS:
        given = rows.get(name)
        if given is None and name == "weekdays":
            given = WEEKDAYS
        frames[name] = frame(spark, name, given or [])
    return Tables.from_frames(spark, **frames)
