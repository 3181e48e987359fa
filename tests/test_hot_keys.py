"""Results stay exact when one customer holds a third of all tickets.

The rows are made up for the test: customer 1 buys a third of the tickets,
guests another third, and a tenth of the rows are delivered twice.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd

from farebox.plans import reports, summaries
from tests.frames import tables, ticket


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        customer = 1 if i % 3 == 0 else (None if i % 3 == 1 else 2 + rng.randrange(40))
        rows.append(ticket(i, 1 + rng.randrange(30), customer_id=customer,
                           discount_id=rng.choice([None, 1, 2]),
                           purchase_date=dt.date(2017, 2 * rng.randrange(1, 7), 1),
                           final_price=Decimal(rng.randrange(100, 5000)) / 100))
    return rows + rows[::10]


def test_customer_summary_with_a_hot_customer(spark):
    rows = _rows()
    customers = [dict(customer_id=c, first_name="A", last_name="B", email=f"{c}@x",
                      registration_date=dt.date(2010, 1, 1), city_state_id=1) for c in range(1, 42)]
    t = tables(spark, tickets=rows, customers=customers)
    got = {r.customer_id: (r.tickets_bought, r.total_spent)
           for r in summaries.customer_purchase_summary(t).collect()}
    pdf = pd.DataFrame(rows).drop_duplicates("ticket_id")
    pdf = pdf[pdf.customer_id.notna()]
    want = {int(k): (len(g), sum(g.final_price)) for k, g in pdf.groupby("customer_id")}
    assert {k: v for k, v in got.items() if v[0]} == want
    assert got[1][0] == 1000


def test_guest_discounts_with_hot_null_keys(spark):
    rows = _rows()
    discounts = [dict(discount_id=1, name="S", percentage=Decimal("10.00")),
                 dict(discount_id=2, name="T", percentage=Decimal("20.00"))]
    t = tables(spark, tickets=rows, discounts=discounts,
               customers=[dict(customer_id=1, first_name="A", last_name="B", email="a",
                               registration_date=dt.date(2010, 1, 1), city_state_id=1)])
    got = {r.discount_id: (r.discount_count, r.total_discount)
           for r in reports.top_guest_discounts(t, k=2).collect()}
    pdf = pd.DataFrame(rows).drop_duplicates("ticket_id")
    pdf = pdf[pdf.discount_id.notna() & (pdf.customer_id != 1)]
    pct = {1: Decimal("10.00"), 2: Decimal("20.00")}
    want = {int(k): (len(g), sum(p * pct[int(k)] for p in g.final_price) / 100)
            for k, g in pdf.groupby("discount_id")}
    assert got == want
