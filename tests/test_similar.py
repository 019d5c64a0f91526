"""Similar texts against a comparison of all pairs, over names made up for the test."""

import numpy as np

from starforge.operators.similar import similar_texts
from starforge.plans.countries import run_country_name_candidates
from starforge.sources.tables import Inputs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_similar_pair_is_missed(spark):
    random = np.random.default_rng(12)
    letters = list("ABÉ ")
    names = ["", "A", "B", "AB"] + ["".join(random.choice(letters, int(n))) for n in random.integers(1, 30, 150)]
    for name in names[4:120]:  # the same with a few letters changed, added or left out
        changed = list(name)
        for _ in range(int(random.integers(0, len(name) // 4 + 2))):
            at = int(random.integers(0, len(changed) + 1))
            changed[at:at + int(random.integers(0, 2))] = random.choice(letters, int(random.integers(0, 2)))
        names.append("".join(changed))
    left = spark.createDataFrame([(i, n) for i, n in enumerate(names)] + [(-1, None)], "i int, a string")
    right = spark.createDataFrame([(i, n) for i, n in enumerate(names[::-1])] + [(-1, None), (0, names[-1])], "j int, b string")
    got = {(r.i, r.j): r.distance for r in similar_texts(left, right, "a", "b").collect()}
    expected = {(i, j): d for i, a in enumerate(names) for j, b in enumerate(names[::-1])
                if abs(len(a) - len(b)) <= 8 and (d := edits(a, b)) <= max(len(a), len(b)) // 4}
    assert len(expected) > len(names) and got == expected


def test_candidates_of_all_unmatched_countries(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    codes = inputs.country_codes.collect()
    expected = set()
    for country, in inputs.country_temperatures.select("country").distinct().collect():
        if country.upper() in {c["name"] for c in codes}:
            continue
        for c in codes:
            a, b = (x.upper().split("(")[0].strip(" ") for x in (country, c["name"]))
            if edits(a, b) <= max(len(a), len(b)) / 4:
                expected.add((country, c["code"], c["name"], edits(a, b)))
    got = run_country_name_candidates(spark, small_dir).collect()
    assert len(got) == len(expected) > 0 and {tuple(r) for r in got} == expected
