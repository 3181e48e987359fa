"""Rankings that are kept current equal rankings counted anew."""

from __future__ import annotations

import random

from farebox.operators.standings import ranked, refresh_reserve, reserve_of
from farebox.plans import changes, versions
from farebox.sources.store import read_current
from farebox.sources.tables import Tables
from tests.oracle import normalize

K, KEEP = 3, 6


def best(scores: dict, group: dict, k: int) -> set:
    found = set()
    for name in set(group.values()):
        order = sorted((-n, key) for key, n in scores.items() if group[key] == name and n > 0)
        found |= {(name, key, -less, at) for at, (less, key) in enumerate(order[:k], 1)}
    return found


def test_a_reserve_gives_the_ranking_after_every_change(spark):
    rng = random.Random(1)
    # d has fewer members than a reserve holds, and nobody in e and f has a score at first.
    group = dict(enumerate("a" * 40 + "b" * 40 + "c" * 40 + "d" * 4 + "e" * 5 + "f" * 5))
    scores = {key: 0 if name in "ef" else rng.randrange(30) for key, name in group.items()}
    members = spark.createDataFrame([(name, key) for key, name in group.items()], "group string, key long")

    def table(numbers: dict, name: str):
        return spark.createDataFrame([(group[key], key, n) for key, n in numbers.items()], f"group string, key long, {name} long")

    asked = []

    def score_of(keys):
        asked.append(keys.count())
        return table(scores, "score").join(keys, "key", "left_semi").select("key", "score")

    reserve = reserve_of(table(scores, "score"), KEEP).checkpoint()
    for step in range(5):
        moved = {key: max(rng.randrange(-4, 5), -scores[key]) for key in rng.sample(sorted(scores), 15)}
        if step == 2:  # b's best lose all they have, so others must take their places
            moved |= {key: -n for name, key, n, _ in best(scores, group, 5) if name == "b"} | {125: 2}
        scores |= {key: scores[key] + n for key, n in moved.items()}
        reserve = refresh_reserve(reserve, table(moved, "change"), members, score_of, K, KEEP).checkpoint()
        assert {tuple(r) for r in ranked(reserve, K, "at").collect()} == best(scores, group, K)
    entrants, refilled = asked[::2], asked[1::2]
    assert max(entrants) < 10 and refilled[2] >= 40 and refilled.count(0) >= 2
    assert reserve_of(table(scores, "score").limit(0), KEEP).count() == 0


def test_the_next_run_goes_on_from_the_stored_reserve(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    early, late = (t.ticket_changes.where(f"(changed_at < '2018-01-17') = {first}") for first in ("true", "false"))
    versions.refresh_city_top_customers(t.with_table("ticket_changes", early), keep=12, out_dir=str(tmp_path))
    reserve = read_current(spark, str(tmp_path), "city_customer_reserve")
    between = t.with_table("tickets", changes.apply_ticket_changes(t.with_table("ticket_changes", early), write=False).checkpoint())
    between = between.with_table("ticket_changes", late)
    again = versions.refresh_city_top_customers(between, keep=12, reserve=reserve, out_dir=str(tmp_path))
    anew = versions.refresh_city_top_customers(between, out_dir=str(tmp_path / "anew"))
    assert early.count() and late.count()
    assert normalize(map(tuple, again.collect())) == normalize(map(tuple, anew.collect()))
