"""Trailing routes from daily sketches, and suggestions for unknown names.

All rows here are made up for the tests."""

import datetime as dt
import random

from portflow.plans import routes, suggestions
from test_plans import feed, write_tables


def test_estimates_stay_within_their_bounds(spark, scratch):
    rnd = random.Random(4)
    rows = [feed(f"P{rnd.randint(0, 40)}", rnd.choice(["AAA", " aaa", "BBB"]) if i % 3 else f"C{i % 90}", f"2023-0{rnd.choice('1267')}-{rnd.randint(1, 28):02d}", rnd.choice([0, 1, 5]))
            for i in range(6000)]
    rows += [feed("P1", None, "2023-01-01", 3), feed(None, "AAA", "2023-01-01", 3), feed("P1", "AAA", "2023-02-30", 3), feed("P1", "AAA", "2025-01-01", None)]
    d = write_tables(spark, {"arrivals": rows})
    kept = [(int(r[2][5:7]) * 31 + int(r[2][8:]), r[0], r[1].strip().upper(), r[2]) for r in rows if r[0] and r[1] and r[3] and r[2] != "2023-02-30"]
    day = lambda text: dt.date.fromisoformat(text)
    got = routes.active_routes_trailing(spark, d, out_dir=f"{scratch}/daily").collect()
    assert {r.day for r in got} == {day(t) for *_, t in kept}
    off = []
    for r in got:
        window = [(p, c) for _, p, c, t in kept if 0 <= (r.day - day(t)).days < 28]
        assert r.n_rows == len(window)
        off.append(abs(r.routes_est / len(set(window)) - 1))
    assert max(off) < 0.15 and sum(o < 0.05 for o in off) >= 0.95 * len(off)
    # A shorter period comes from the same table.
    assert all(r.n_rows == sum(day(t) == r.day for *_, t in kept) for r in routes.active_routes(spark.read.parquet(f"{scratch}/daily"), 1).collect())


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    rnd = random.Random(6)
    known = ["Alpha Port", "alpha  port", "Beta Air", "Ab", "\u00c9cluse Nord", "B"]
    names = [None, "", " ", "x" * 3000, "ab", " ALPHA\tPORT ", "Beta Air"]
    for _ in range(300):
        name = list(rnd.choice(known))
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randint(0, len(name))
            name[at : at + rnd.randint(0, 1)] = rnd.choice(["", "a", "\u00c9", " "])
        names.append("".join(name))
    poe = [(k, "S", 1.0, 1.0, "Sea", "A", "X") for k in known]
    d = write_tables(spark, {"arrivals": [feed(n, "AAA", "2023-13-01", i or None) for i, n in enumerate(names)], "poe": poe})
    plain = lambda name: " ".join(name.split()).lower()
    for most in (0, 1, 2):
        expected = set()
        for name in set(names) - {None, *known}:
            visitors = sum(i for i, n in enumerate(names) if n == name)
            near = [(name, k, _edits(plain(name), plain(k)), visitors) for k in known]
            expected |= {n for n in near if n[2] <= most} or {(name, None, None, visitors)}
        got = [tuple(r) for r in suggestions.entry_point_name_suggestions(spark, d, most).collect()]
        assert set(got) == expected and len(got) == len(expected)
