"""Version operators on hot groups: many copies of one row and many versions
of one key give exactly what a plain ordered pass over all rows gives."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from strata.functions.text import fold
from strata.operators.history import close_versions, next_value, type2_history
from strata.schemas import BRONZE


def _brute_force_ends(rows):
    """Order each key's rows by (start, NULL first; id) and take the next start."""
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[1].upper(), []).append(r)
    out = Counter()
    for group in by_key.values():
        group.sort(key=lambda r: (r[5] is not None, r[5] or dt.datetime.min, r[0]))
        for i, r in enumerate(group):
            nxt = group[i + 1][5] if i + 1 < len(group) else None
            out[(r[0], r[5], None if nxt is None else nxt.date() - dt.timedelta(days=1))] += 1
    return out


def test_hot_copy_group_and_hot_key(spark):
    def t(day):
        return dt.datetime(2020, 1, day, 8, 30)

    # Made-up product versions: one row sent 3000 times, same-day versions,
    # NULL starts, a key differing only in case, and a key with 400 versions.
    rows = [(1, "AB-CD-X-1", "n", D("1"), "M", t(1))] * 3000
    rows += [(2, "AB-CD-X-1", "n", D("1"), "M", t(5)), (3, "ab-cd-x-1", "n", D("1"), "M", t(5))] * 2
    rows += [(4, "AB-CD-X-1", "n", None, "M", None)] * 2 + [(5, "AB-CD-X-1", "n", None, "R", None)]
    rows += [(100 + i, "EF-GH-Y-2", "m", D("2"), "S", dt.datetime(2000, 1, 1) + dt.timedelta(days=i)) for i in range(400)]
    df = spark.createDataFrame(rows, BRONZE["crm_prd_info"]).repartition(7)
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    out = close_versions(df, [fold("prd_key")], "prd_start_dt", "prd_end_dt", order)
    got = Counter((r.prd_id, r.prd_start_dt, r.prd_end_dt) for r in out.collect())
    assert got == _brute_force_ends(rows)


def test_history_of_a_hot_customer(spark):
    base = dt.date(2020, 1, 1)
    # Made-up customer versions: one id with 500 dated versions, copies on one
    # date, rows without a date, and a second id.
    rows = [(7, f"K{i % 3}", "a", "b", "S", "F", base + dt.timedelta(days=i)) for i in range(500)]
    rows += [(7, "K9", "z", "b", "S", "F", base)] * 50 + [(7, "K0", "a", "b", "S", "F", None)] * 5
    rows += [(8, "K8", "a", "b", "M", "M", base)]
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"]).repartition(5)
    tiebreak = [F.col(c).asc_nulls_first() for c in ("cst_key", "cst_firstname")]
    hist = {(r.cst_id, r.cst_create_date): r for r in type2_history(df, "cst_id", "cst_create_date", tiebreak).collect()}
    assert len(hist) == 501
    assert hist[(7, base)].cst_key == "K0" and hist[(7, base)].valid_to == base
    last = hist[(7, base + dt.timedelta(days=499))]
    assert last.valid_to is None and last.is_current
    assert hist[(8, base)].is_current
    assert sum(r.is_current for r in hist.values()) == 2


def test_lookup_with_a_hot_key_keeps_every_match(spark):
    from strata.operators.joins import enrich

    # Made-up customers and ERP rows: one customer number holds most ERP rows.
    cust = spark.createDataFrame([(1, "ck1"), (2, "CK2"), (3, "CK3"), (4, None)], "cst_id bigint, cst_key string")
    erp = [("CK1", i) for i in range(3000)] + [("ck2", 1), ("ck2", 2), (None, 9), ("CK7", 5)]
    demo = spark.createDataFrame(erp, "cid string, v int")
    spread = enrich(cust, demo, "cst_key", "cid", ["v"], ignore_case=True, repeated_keys=True)
    plain = enrich(cust, demo, "cst_key", "cid", ["v"], ignore_case=True)
    got = Counter((r.cst_id, r.v) for r in spread.collect())
    assert got == Counter((r.cst_id, r.v) for r in plain.collect())
    assert sum(got.values()) == 3000 + 2 + 1 + 1


def test_next_value_with_null_keys_and_ties(spark):
    rows = [(None, 1, "a"), (None, 2, "b"), ("x", 1, "c"), ("x", 1, "c"), ("x", 3, "d"), ("y", 5, "e")]
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(3)
    out = next_value(df, ["k"], [F.col("o").asc()], "v", "nxt")
    got = Counter((r.k, r.o, r.v, r.nxt) for r in out.collect())
    assert got == Counter([(None, 1, "a", "b"), (None, 2, "b", None), ("x", 1, "c", "c"), ("x", 1, "c", "d"),
                           ("x", 3, "d", None), ("y", 5, "e", None)])
