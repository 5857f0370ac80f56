"""Keys, renumbered codes and sheet layouts against brute force; all names and amounts are made up for the tests."""

import random
from itertools import combinations

from ledger_spark.operators.coverage import find_join_keys
from ledger_spark.operators.evolution import renumbered_codes, restated_amounts
from ledger_spark.operators.layouts import compare_layouts, moved_columns


def test_join_keys(spark):
    rng = random.Random(1)
    rows = [tuple(rng.choice([None, "p", "q", "r"]) for _ in "abcd") for _ in range(9)]
    facts = [tuple(rng.choice([None, "p", "q"]) for _ in "abcd") for _ in range(200)]
    schema = "a string, b string, c string, d string"
    keys = []
    for size in range(1, 4):
        for k in combinations(range(3), size):
            if len({tuple(r[i] for i in k) for r in rows}) == len(rows) and not any(set(x) <= set(k) for x in keys):
                keys.append(k)
    want = [("list", "+".join("abc"[i] for i in k), 200,
             sum(None not in (f := [x[i] for i in k]) and f in [[r[i] for i in k] for r in rows] for x in facts)) for k in keys]
    dims = {"list": spark.createDataFrame(rows, schema).drop("d"), "repeated": spark.createDataFrame(rows + rows, schema)}
    assert sorted(map(tuple, find_join_keys(spark.createDataFrame(facts, schema), dims).collect())) == sorted(want)


def greedy(pairs):
    used, out = set(), []
    for gap, old, new in sorted(pairs):
        if not {("old", old), ("new", new)} & used:
            used |= {("old", old), ("new", new)}
            out.append((old, new, gap))
    return out


def test_renumbered_codes(spark):
    """A chain of rivals: every pair but the first loses one code to the pair before it."""
    rng = random.Random(2)
    old = {f"A{i}": 10 * i for i in range(8)} | {f"R{i}": rng.randrange(50) for i in range(12)}
    new = {f"B{i}": 10 * i + 4 - i % 3 for i in range(8)} | {f"S{i}": rng.randrange(50) for i in range(12)}
    label = {c: "Rent  paid" if c[0] in "AB" else f"label {int(c[1:]) % 3}" for c in [*old, *new]}
    codes = [("2020", c, label[c]) for c in old] + [("2022", c, label[c].upper() + " ") for c in new]
    codes += [(y, "same", "Rent paid") for y in ("2020", "2022")] + [("2022", "blank", " "), ("2020", "gone", None)]
    fact = [("2020", c, -x) for c, x in old.items()] + [("2022", c, x) for c, x in new.items() if x] + [("2022", "A1", 999)]
    out = renumbered_codes(spark.createDataFrame(fact, "fy string, SubCode string, amount int"),
                           spark.createDataFrame(codes, "fy string, SubCode string, subcode_label string")).collect()
    pairs = [(abs(x - y), a, b) for a, x in old.items() for b, y in new.items() if label[a] == label[b]]
    assert sorted((r.old_code, r.new_code, int(r.gap)) for r in out) == sorted(greedy(pairs)) and {r.fy for r in out} == {"2022"}


def fewest_moves(pairs):
    for size in range(len(pairs) + 1):
        fits = []
        for gone in combinations(sorted(new for _, new in pairs), size):
            stay = sorted(p for p in pairs if p[1] not in gone)
            if [new for _, new in stay] == sorted(new for _, new in stay):
                fits.append(list(gone))
        if fits:
            return min(fits)


def test_moved_columns():
    for seed in range(300):
        rng = random.Random(seed)
        n = rng.randrange(8)
        pairs = list(zip(rng.sample(range(12), n), rng.sample(range(12), n)))
        assert moved_columns(pairs) == fewest_moves(pairs)


def test_layout_changes(spark):
    sheets = {"2019": ["org", "sheet", "value", "note", "note", "row"], "2021": ["value", "Org", "sheet", "note", "line", "extra"]}
    target = {"org": "o", "row": "r", "line": "r", "value": "v"}
    cells = [("FT", "data", fy, i, h, h.lower(), target.get(h.lower())) for fy, names in sheets.items() for i, h in enumerate(names)]
    columns = spark.createDataFrame(cells, "sector string, role string, fy string, col_idx int, header string, key string, target string")
    out = sorted(map(tuple, compare_layouts(columns, columns).collect()), key=repr)
    same = ("FT", "data", "2021", "2019")
    assert out == [(*same, "added", False, None, "extra", None, 5), (*same, "moved", True, "value", "value", 2, 0),
                   (*same, "removed", False, "note", None, 4, None), (*same, "renamed", False, "row", "line", 5, 4)]


def test_restated_amounts(spark):
    rows = [("2020-21", "FT", "Ash", "TAC 1", 1, "A1CY2", "E", 5), ("2020-21", "FT", "Ash", "tac1", 1, "A1CY2", "E", 1),
            ("2021-22", "Trust", "ASH", "TAC1", 1, "A1PY2", "E", 9), ("2021-22", "Trust", "Ash", "TAC1", 1, "A1PY2", "E", 7),
            ("2021-22", "FT", "Oak", "TAC1", None, "PY", None, 3), ("2020-21", "FT", "Oak", "TAC1", None, "CY", None, 3),
            ("2021-22", "FT", "Oak", "TAC1", 2, "PYCY", "E", 4), ("2021-22", "FT", "Oak", "TAC1", 3, "PY", "E", 4)]
    fact = spark.createDataFrame(rows, "fy string, sector string, org_name_raw string, WorkSheetName string, TableID int, MainCode string, "
                                       "SubCode string, amount int")
    listed = [("FT", "Ash", "P1"), ("Trust", "ASH", "P1"), ("Trust", "ASH", None), ("Trust", "Ash", "P1"), ("Trust", "Ash", "P2")]
    out = restated_amounts(fact, spark.createDataFrame(listed, "sector string, org_name_raw string, provider_id string")).collect()
    assert [(r.fy, r.provider, r.ws_key, r.MainCode, int(r.reported_amount), int(r.change)) for r in out] == [
        ("2021-22", "P1", "tac1", "A1CY2", 6, 3)]


def test_restated_amounts_are_summed_without_sorting_the_fact(spark):
    rows = [("2020-21", "Ash", "CY", 5), ("2021-22", "Ash", "PY", 4), ("2021-2022", "Ash", "PY", 3), ("2021-22", "Ash", "PY", None),
            (None, "Ash", "PY", 9), ("2020-21", None, "CY", 1), ("2021-22", None, "PY", 2), ("2021-22", None, "PY", 2)]
    fact = spark.createDataFrame([(fy, "FT", org, "TAC1", 1, code, "E", x) for fy, org, code, x in rows],
                                 "fy string, sector string, org_name_raw string, WorkSheetName string, TableID int, MainCode string, "
                                 "SubCode string, amount int")
    out = restated_amounts(fact, spark.createDataFrame([], "sector string, org_name_raw string, provider_id string"))
    assert {(r.fy, r.provider, int(r.reported_amount), int(r.restated_amount)) for r in out.collect()} == {
        ("2021-22", "Ash", 5, 7), ("2021-22", None, 1, 4)}
    # Only the last step, over one row per organisation and line, sorts: it takes a maximum of texts.
    plan = out.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") == 2
