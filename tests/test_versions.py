"""The ticket table over time, on hand-built feeds and on the tables full of NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farebox.operators.compare import compare_versions, differing_slices
from farebox.plans import changes, versions
from farebox.session import join_path
from farebox.sources.store import current_parts, read_parts
from farebox.sources.tables import Tables
from tests.frames import D, M, tables, ticket
from tests.oracle import normalize

COLUMNS = ["a", "b"]
SCHEMA = "id long, a string, b int"


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def change(number, op, ticket_id, minute, **kw):
    row = ticket(ticket_id, 1, **kw) if op != "D" else dict(ticket_id=ticket_id)
    return dict(row, change_id=number, op=op, username="u", changed_at=dt.datetime(2018, 1, 1, 0, minute))


def test_versions_are_compared_without_joining_equal_slices(spark):
    old = [(i, f"v{i}", i) for i in range(500)] + [(1000, "", None), (1001, None, 5), (1003, "x", None)]
    new = [r for r in reversed(old) if r[0] != 7] + [(2000, "n", None)]
    new = [{9: (9, "V9", None), 1001: (1001, "", 5)}.get(r[0], r) for r in new]
    a, b = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    found = {tuple(r) for r in compare_versions(a, b, "id", COLUMNS).collect()}
    assert found == {(7, "removed", None), (9, "changed", "a,b"), (1001, "changed", "a"), (2000, "added", None)}
    assert differing_slices(a, b, "id", COLUMNS).count() <= 4
    assert differing_slices(a, a.repartition(3), "id", COLUMNS).isEmpty()
    assert compare_versions(a, b, "id", COLUMNS, slices=1).count() == 4


def test_a_value_that_moves_to_another_column_is_a_difference(spark):
    schema = "id long, a string, b string"
    a, b = spark.createDataFrame([(1, "x", None)], schema), spark.createDataFrame([(1, None, "x")], schema)
    assert [tuple(r) for r in compare_versions(a, b, "id", COLUMNS).collect()] == [(1, "changed", "a,b")]


def test_history_has_a_version_per_change_that_alters_something(spark, tmp_path):
    t = tables(spark, tickets=[ticket(1, 1), ticket(1, 1), ticket(2, 1), ticket(3, 1)], ticket_changes=[
        change(5, "U", 1, 3, cabin_type_id=2), change(1, "U", 1, 5, cabin_type_id=2),  # the second alters nothing
        change(2, "U", 2, 4, cabin_type_id=9), change(3, "U", 2, 4),                   # undone at the same moment
        change(4, "I", 4, 1), change(6, "D", 4, 2), change(7, "I", 4, 9, final_price=M("3.00"))])
    at = lambda minute: dt.datetime(2018, 1, 1, 0, minute)
    found = versions.ticket_history(t, out_dir=str(tmp_path)).select(
        "ticket_id", "cabin_type_id", "final_price", "valid_from", "valid_to").collect()
    assert normalize(map(tuple, found)) == normalize([
        (1, 1, M("10.00"), None, at(3)), (1, 2, M("10.00"), at(3), None), (2, 1, M("10.00"), None, None),
        (3, 1, M("10.00"), None, None), (4, 1, M("10.00"), at(1), at(2)), (4, 1, M("3.00"), at(9), None)])


def test_history_gives_the_table_at_any_moment(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    history = versions.ticket_history(t, out_dir=str(tmp_path))
    moments = [r[0] for r in t.ticket_changes.select("changed_at").orderBy("change_id").limit(500).collect()]
    for moment in (moments[100], moments[300], max(moments), dt.datetime(2000, 1, 1)):
        so_far = t.with_table("ticket_changes", t.ticket_changes.where(F.col("changed_at") <= F.lit(str(moment)).cast("timestamp_ntz")))
        assert rows(versions.tickets_as_of(history, moment)) == rows(changes.apply_ticket_changes(so_far, write=False))


def test_only_months_with_old_names_are_written_again(spark, tmp_path):
    bought = {1: D(2016, 3, 5), 2: D(2016, 4, 5), 3: D(2017, 3, 5), 4: None}
    t = tables(spark, tickets=[ticket(i, 1, purchase_date=d, customer_name=None if i == 2 else f"n{i}") for i, d in bought.items()] * 2)
    found = versions.redact_old_names(t, out_dir=str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("tickets", D(2016, 3, 1), 1)]
    run = os.listdir(tmp_path / "names_cleared")
    root = join_path(str(tmp_path), "names_cleared", run[0])
    parts = current_parts(spark, root, "tickets")
    assert len(parts) == 4 and len({p.split("/")[-2] for p in parts}) == 2
    schema = versions._by_month("tickets")
    assert sorted(map(tuple, read_parts(spark, root, "tickets", schema).select("ticket_id", "customer_name").collect()), key=str) == [
        (1, None), (1, None), (2, None), (2, None), (3, "n3"), (3, "n3"), (4, "n4"), (4, "n4")]
    assert versions.clear_old_names(spark, root, "tickets", D(2017, 1, 1)).isEmpty()
    assert current_parts(spark, root, "tickets") == parts
