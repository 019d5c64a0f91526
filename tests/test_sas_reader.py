"""The statistical-package reader runs one task per file and conforms columns."""

import pandas as pd

from starforge.schemas import ddl_schema
from starforge.sources.sas import read_sas


def test_one_task_per_file_with_injected_decoder(spark, tmp_path):
    for name in ["jan16", "feb16", "mar16"]:
        (tmp_path / f"i94_{name}_sub.sas7bdat").write_bytes(b"not decoded by this test")

    def decode(path):
        # Made-up chunks standing in for decoded file contents.
        month = path.rsplit("_", 2)[-2]
        yield pd.DataFrame({"CICID": [1.0, 2.0], "GENDER": [b"F", b"   "], "MONTH": [month] * 2})
        yield pd.DataFrame({"CICID": [3.0], "GENDER": [None], "MONTH": [month]})

    schema = ddl_schema("cicid double, gender string, month string, extra string")
    df = read_sas(spark, str(tmp_path / "*.sas7bdat"), schema=schema, decoder=decode)
    assert df.rdd.getNumPartitions() == 3
    rows = sorted(tuple(r) for r in df.collect())
    assert len(rows) == 9
    assert {r[2] for r in rows} == {"jan16", "feb16", "mar16"}
    assert sorted({r[1] for r in rows}, key=str) == ["F", None]
    assert all(r[3] is None for r in rows)
