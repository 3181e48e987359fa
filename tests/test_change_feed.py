"""The change-feed merge equals replaying every ticket's changes one by one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.change_feed import merge_changes
from farebox.sources.schemas import SCHEMAS

COLS = ["trip_id", "customer_id", "final_price"]
SCHEMA_BASE = "ticket_id long, trip_id long, customer_id long, final_price decimal(10,2)"
SCHEMA_CHANGES = ("change_id long, op string, changed_at timestamp_ntz, ticket_id long, "
                  "trip_id long, customer_id long, final_price decimal(10,2)")


def replay(base, changes):
    """Apply changes per key in (changed_at, change_id) order, price protected."""
    state = {k: dict(v) for k, v in base.items()}
    for ch in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        key, op = ch["ticket_id"], ch["op"]
        image = {c: ch[c] for c in COLS}
        if op == "D":
            state.pop(key, None)
        elif op == "I" and key not in state:
            state[key] = image
        elif key in state:  # I on a present row, or U
            price = state[key]["final_price"]
            state[key] = dict(image, final_price=price)
    return state


values = st.one_of(st.none(), st.integers(1, 3))
prices = st.one_of(st.none(), st.sampled_from([Decimal("1.00"), Decimal("2.50")]))
change = st.fixed_dictionaries({
    "op": st.sampled_from(["I", "U", "D"]), "minute": st.integers(0, 3),
    "ticket_id": st.integers(1, 4), "trip_id": values, "customer_id": values,
    "final_price": prices})
start_row = st.fixed_dictionaries({"trip_id": values, "customer_id": values,
                                   "final_price": prices})


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(base=st.dictionaries(st.integers(1, 4), start_row, max_size=4),
       feed=st.lists(change, max_size=10))
def test_merge_equals_replay(spark, base, feed):
    changes = [dict(c, change_id=i, changed_at=dt.datetime(2018, 1, 1, 0, c["minute"]))
               for i, c in enumerate(feed)]
    base_df = spark.createDataFrame(
        [(k, v["trip_id"], v["customer_id"], v["final_price"]) for k, v in base.items()],
        SCHEMA_BASE)
    ch_df = spark.createDataFrame(
        [(c["change_id"], c["op"], c["changed_at"], c["ticket_id"], c["trip_id"],
          c["customer_id"], c["final_price"]) for c in changes], SCHEMA_CHANGES)
    got = {r.ticket_id: {c: r[c] for c in COLS}
           for r in merge_changes(base_df, ch_df, "ticket_id", COLS, ["final_price"]).collect()}
    assert got == replay(base, changes)


def test_arrival_order_does_not_matter(spark):
    rows = [(1, "I", dt.datetime(2018, 1, 2), 7, 1, 1, Decimal("5.00")),
            (2, "D", dt.datetime(2018, 1, 1), 7, None, None, None),
            (3, "U", dt.datetime(2018, 1, 3), 7, 2, 2, Decimal("9.00"))]
    base = spark.createDataFrame([(7, 0, 0, Decimal("1.00"))], SCHEMA_BASE)
    forward = spark.createDataFrame(rows, SCHEMA_CHANGES)
    backward = spark.createDataFrame(list(reversed(rows)), SCHEMA_CHANGES)
    a = merge_changes(base, forward, "ticket_id", COLS, ["final_price"]).collect()
    b = merge_changes(base, backward, "ticket_id", COLS, ["final_price"]).collect()
    assert a == b == [(7, 2, 2, Decimal("5.00"))]
    assert SCHEMAS["tickets"]["final_price"].dataType.simpleString() == "decimal(10,2)"


def replay_states(base, changes):
    """Per change: (present before, values before, present after, values after)."""
    state = {k: dict(v) for k, v in base.items()}
    out = {}
    for ch in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        key = ch["ticket_id"]
        before = state.get(key)
        nxt = replay({key: before} if before is not None else {}, [ch]).get(key)
        out[ch["change_id"]] = (before is not None, before, nxt is not None, nxt)
        if nxt is None:
            state.pop(key, None)
        else:
            state[key] = nxt
    return out


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(base=st.dictionaries(st.integers(1, 3), start_row, max_size=3),
       feed=st.lists(change, max_size=14))
def test_replay_states_equal_one_by_one_replay(spark, base, feed):
    from farebox.operators.change_feed import replay_changes

    changes = [dict(c, change_id=i, changed_at=dt.datetime(2018, 1, 1, 0, c["minute"]))
               for i, c in enumerate(feed)]
    base_df = spark.createDataFrame(
        [(k, v["trip_id"], v["customer_id"], v["final_price"]) for k, v in base.items()],
        SCHEMA_BASE)
    ch_df = spark.createDataFrame(
        [(c["change_id"], c["op"], c["changed_at"], c["ticket_id"], c["trip_id"],
          c["customer_id"], c["final_price"]) for c in changes], SCHEMA_CHANGES)
    rows = replay_changes(base_df, ch_df, "ticket_id", COLS, ["final_price"], blocks=3).collect()
    got = {}
    for r in rows:
        b = {c: r[f"_before_{c}"] for c in COLS} if r["_present_before"] else None
        a = {c: r[f"_after_{c}"] for c in COLS} if r["_present_after"] else None
        got[r["change_id"]] = (r["_present_before"], b, r["_present_after"], a)
    assert got == replay_states(base, changes)


def test_one_hot_ticket_spread_over_blocks(spark):
    from farebox.operators.change_feed import replay_changes

    ops = ["I", "U", "U", "D", "U", "I", "U", "I", "D", "D", "I", "U"] * 5
    changes = [dict(change_id=i, op=op, ticket_id=1, changed_at=dt.datetime(2018, 1, 1, i // 7),
                    trip_id=i, customer_id=None if i % 3 else i, final_price=Decimal(i))
               for i, op in enumerate(ops)]
    base = {1: {"trip_id": 0, "customer_id": 0, "final_price": Decimal("9.00")}}
    base_df = spark.createDataFrame([(1, 0, 0, Decimal("9.00"))], SCHEMA_BASE)
    ch_df = spark.createDataFrame(
        [(c["change_id"], c["op"], c["changed_at"], 1, c["trip_id"], c["customer_id"],
          c["final_price"]) for c in changes], SCHEMA_CHANGES)
    ev = replay_changes(base_df, ch_df, "ticket_id", COLS, ["final_price"], blocks=6)
    rows = ev.collect()
    assert len({r["_block"] for r in rows}) > 1
    got = {r["change_id"]: (r["_present_before"],
                            {c: r[f"_before_{c}"] for c in COLS} if r["_present_before"] else None,
                            r["_present_after"],
                            {c: r[f"_after_{c}"] for c in COLS} if r["_present_after"] else None)
           for r in rows}
    assert got == replay_states(base, changes)
