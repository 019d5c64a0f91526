"""Quick returns, as tables and as streams, against all pairs of forms made up for the test."""

import datetime

import numpy as np

from starforge.plans.arrivals import clean_arrivals
from starforge.schemas import RAW_ARRIVALS, WHOLE_NUMBER_ARRIVALS
from starforge.streaming.returns import match_quick_returns, quick_returns, read_quick_returns

NAMES = RAW_ARRIVALS.fieldNames()
KEYS = {"birth_country_code": ["101"], "residence_country_code": ["101"], "us_state_code": ["SA"], "visa_mode_id": [2],
        "visa_type_code": ["B2"], "arrival_type_id": [1]}


def form(number, traveller, arrived, left=None, state="SA"):
    row = dict.fromkeys(NAMES) | {
        "cicid": number, "i94yr": 2016, "i94mon": 4, "i94cit": 101, "i94res": 101, "i94port": "P1", "arrdate": arrived, "i94mode": 1,
        "i94addr": state, "depdate": left, "i94visa": 2, "count": 1, "visatype": "B2", "admnum": traveller}
    return row


def test_streams_match_what_whole_tables_do(spark, tmp_path):
    random = np.random.default_rng(3)
    forms = [form(i, int(t), 20400, int(d)) for i, (t, d) in enumerate(zip(random.integers(0, 12, 60), random.integers(20400, 20700, 60)))]
    forms += [form(900, 1, 20400, 20500), form(900, 1, 20400, 20510), form(901, None, 20400, 20500), form(902, 1, 20400), *forms[:9]]
    returns = [form(1000 + i, int(t), int(d)) for i, (t, d) in enumerate(zip(random.integers(0, 12, 60), random.integers(20400, 20700, 60)))]
    returns += [form(2000, 1, 20500), form(2001, 1, 20590), form(2002, 1, 20591), form(2003, None, 20500), form(2004, 1, 20500, state="ZZ"), *returns[:9]]
    day = datetime.date(1960, 1, 1)
    expected = {(a["admnum"], a["cicid"], day + datetime.timedelta(a["depdate"]), b["cicid"], day + datetime.timedelta(b["arrdate"]), b["arrdate"] - a["depdate"])
                for a in forms for b in returns if a["admnum"] is not None and a["admnum"] == b["admnum"] and a["depdate"]
                and b["i94addr"] == "SA" and 0 <= b["arrdate"] - a["depdate"] <= 90}
    assert {(900, 2000), (900, 2001)} <= {(r[1], r[3]) for r in expected}

    def table(rows, schema):
        doubles = {f.name for f in schema if f.dataType.typeName() == "double"}
        return spark.createDataFrame([tuple(float(r[n]) if n in doubles and r[n] is not None else r[n] for n in NAMES) for r in rows], schema)

    whole = quick_returns(*(clean_arrivals(table(*x), KEYS) for x in ((forms, RAW_ARRIVALS), (returns, WHOLE_NUMBER_ARRIVALS)))).collect()
    assert len(whole) == len(expected) and {tuple(r) for r in whole} == expected
    folders = [str(tmp_path / x) for x in ("forms", "returns", "out", "checkpoint")]
    for part in (slice(0, 50), slice(50, None)):  # stopped and started again in between
        table(forms[part], RAW_ARRIVALS).coalesce(1).write.mode("append").parquet(folders[0])
        table(returns[part], WHOLE_NUMBER_ARRIVALS).coalesce(1).write.mode("append").parquet(folders[1])
        match_quick_returns(spark, *folders[:2], KEYS, *folders[2:])
    streamed = read_quick_returns(spark, folders[2]).collect()
    assert len(streamed) == len(expected) and {tuple(r) for r in streamed} == expected
    assert not (tmp_path / "checkpoint/state").exists()
