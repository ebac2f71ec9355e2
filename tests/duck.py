"""Run SQL in DuckDB over the Parquet tables of a folder and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def compare(spark_df, con, sql: str, max_show: int = 5):
    """(ok, message). Rows compare as multisets, columns matched by name."""
    cols = spark_df.columns
    rel = con.sql(sql)
    dcols = [c for c in rel.columns]
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        if set(c.lower() for c in dcols) >= set(c.lower() for c in cols):
            rel = rel.select(*[f'"{c}"' for c in cols])
        elif len(dcols) != len(cols):
            return False, f"columns differ: spark {cols} vs sql {dcols}"
    want = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    got = Counter(tuple(norm(v) for v in r) for r in spark_df.collect())
    if want == got:
        return True, f"{sum(got.values())} rows"
    extra, missing = got - want, want - got
    msg = f"spark {sum(got.values())} rows, sql {sum(want.values())}; only spark {sum(extra.values())}, only sql {sum(missing.values())}"
    for r in list(extra)[:max_show]:
        msg += f"\n  +{r}"
    for r in list(missing)[:max_show]:
        msg += f"\n  -{r}"
    return False, msg
