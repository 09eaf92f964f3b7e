"""Hand-worked cases of the cleansing rules, on small rows built here."""

import datetime as dt
from decimal import Decimal as D

import pytest
from strata import functions as sf
from strata.operators import cleanse, filters
from strata.plans import gold, silver
from strata.schemas import BRONZE, COUNTRY, GENDER_CODES, GENDER_WORDS, MARITAL, PRODUCT_LINE

AS_OF = dt.datetime(2025, 1, 1)

# (amount, quantity, price) -> (amount out, price out, amount out with the older rule)
REPAIRS = [
    ("20", 2, "10", "20", "10", "20"),
    (None, 2, "10", "20", "10", "20"),
    ("0", 2, "10", "20", "10", "20"),
    ("-20", 2, "10", "20", "10", "20"),
    ("50", 2, "10", "20", "10", "20"),
    ("50", 2, None, "50", "25", "50"),
    ("50", 2, "0", "0", "25", "0"),
    ("50", 2, "-10", "20", "25", "20"),
    (None, 2, "-10", "20", None, "20"),
    ("-50", 2, None, None, "-25", "-50"),
    (None, 2, None, None, None, None),
    ("50", 0, None, "50", None, "50"),
    ("50", 0, "10", "0", "10", "0"),
    ("50", None, "10", "50", "10", "50"),
    ("20", -2, "10", "-20", "10", "-20"),
    ("1", 8, None, "1", "0.13", "1"),
    ("0", None, "10", None, "10", "0"),
]


def _d(v):
    return None if v is None else D(v)


def test_amount_and_price_repair(spark):
    rows = [(i, _d(a), q, _d(p)) for i, (a, q, p, *_) in enumerate(REPAIRS)]
    df = spark.createDataFrame(rows, "i int, a decimal(18,2), q bigint, p decimal(18,2)")
    out = df.select(
        "i",
        sf.repaired_amount("a", "q", "p").alias("amount"),
        sf.repaired_price("a", "q", "p").alias("price"),
        sf.repaired_amount("a", "q", "p", repair_nonpositive=False).alias("older"),
    )
    got = {r.i: (r.amount, r.price, r.older) for r in out.collect()}
    for i, (*_, amount, price, older) in enumerate(REPAIRS):
        assert got[i] == (_d(amount), _d(price), _d(older)), REPAIRS[i]


def test_repairs_read_raw_values_side_by_side(spark):
    bronze = spark.createDataFrame(
        [("SO1", "P", 1, 20100101, 20100102, 20100103, D("50"), 2, D("0"))], BRONZE["crm_sales_details"]
    )
    row = silver.clean_sales(bronze).first()
    assert (row.sls_sales, row.sls_price) == (D("0.00"), D("25.00"))


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def _apply(spark, values, expr, dtype="string"):
    out = _one_col(spark, values, dtype).select("i", expr.alias("o")).collect()
    return [r.o for r in sorted(out, key=lambda r: r.i)]


def test_trim_keeps_tabs_and_nulls(spark):
    # Made-up names with a leading tab and a no-break space.
    assert _apply(spark, ["  Ana ", "\tAna", "Ana ", None, "   "], sf.trim_spaces("v")) == [
        "Ana", "\tAna", "Ana ", None, "",
    ]


@pytest.mark.parametrize(
    "mapping,values,expected",
    [
        (MARITAL, [" s ", "M", "X", "", None], ["Single", "Married", "n/a", "n/a", "n/a"]),
        (GENDER_CODES, [" f", "m ", "Female", None, "U"], ["Female", "Male", "n/a", "n/a", "n/a"]),
        (PRODUCT_LINE, ["m", "R ", "S", "T", "Z", None], ["Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a"]),
        (GENDER_WORDS, ["F", "female ", "m", "MALE", " ", None, "f\r", "other"],
         ["Female", "Female", "Male", "Male", "n/a", "n/a", "n/a", "n/a"]),
    ],
)
def test_code_tables(spark, mapping, values, expected):
    assert _apply(spark, values, sf.map_codes("v", mapping)) == expected


def test_country_keeps_other_names(spark):
    values = [" de ", "US", "USA", " ", None, " Canada ", "United States", "Österreich"]
    assert _apply(spark, values, sf.map_codes("v", COUNTRY, keep_unmapped=True)) == [
        "Germany", "United States", "United States", "n/a", "n/a", "Canada", "United States", "Österreich",
    ]


def test_split_key(spark):
    df = _one_col(spark, ["AB-CD-X-1", "AB", None, "ab-cd-"])
    out = cleanse.split_key(df, "v", "cat", "rest").orderBy("i").collect()
    assert [(r.cat, r.rest) for r in out] == [("AB_CD", "X-1"), ("AB", ""), (None, None), ("ab_cd", "")]


def test_int_dates(spark):
    good = {20101229: dt.date(2010, 12, 29), 20120229: dt.date(2012, 2, 29)}
    bad = [0, 5489, 2010122, 201012290, 20101332, 20110229, -2010122, None]
    values = list(good) + bad
    assert _apply(spark, values, sf.parse_int_date("v"), "bigint") == list(good.values()) + [None] * len(bad)


def test_prefix_separators_and_future_dates(spark):
    assert _apply(spark, ["NASAW1", "nasAW1", "AW1", "NASNAS1", "NAS"], sf.strip_prefix("v", "NAS")) == [
        "AW1", "AW1", "AW1", "NAS1", "",
    ]
    assert _apply(spark, ["AW-0-1"], sf.remove_chars("v", "-")) == ["AW01"]
    days = [dt.date(2025, 1, 1), dt.date(1850, 1, 1), dt.date(2025, 1, 2)]
    assert _apply(spark, days, sf.null_after("v", AS_OF), "date") == days[:2] + [None]


def test_first_known(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "c string, e string")
    assert [r.g for r in df.select(sf.first_known("c", "e").alias("g")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_load_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.range(1).select(sf.load_time(AS_OF).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == AS_OF


def test_key_filters(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (-3,)], "cst_id bigint")
    assert sorted(r.cst_id for r in filters.drop_missing_keys(df, "cst_id").collect()) == [-3, 0, 1]
    assert sorted(r.cst_id for r in filters.drop_missing_keys(df, "cst_id", zero_is_missing=True).collect()) == [-3, 1]


def _ts(day):
    return None if day is None else dt.datetime.combine(day, dt.time(6, 0))


def test_product_history_and_product_keys(spark):
    d = dt.date
    raw = [
        (1, "AB-CD-X-1", d(2011, 7, 1)),
        (2, "AB-CD-X-1", d(2012, 3, 1)),
        (3, "AB-CD-X-1", d(2013, 1, 1)),
        (4, "AB-CD-Y-2", d(2012, 5, 5)),
        (5, "AB-CD-Y-2", d(2012, 5, 5)),
        (6, "EF-GH-X-1", d(2010, 1, 1)),
        (7, "EF-GH-Z-3", None),
    ]
    bronze = spark.createDataFrame(
        [(i, k, f"n{i}", D("1"), "M", _ts(s)) for i, k, s in raw], BRONZE["crm_prd_info"]
    )
    prd = silver.clean_products(bronze)
    ends = {r.prd_id: r.prd_end_dt for r in prd.collect()}
    assert ends == {1: d(2012, 2, 29), 2: d(2012, 12, 31), 3: None, 4: d(2012, 5, 4), 5: None, 6: None, 7: None}
    cat = spark.createDataFrame([], BRONZE["erp_px_cat_g1v2"])
    keys = {r.product_id: r.product_key for r in gold.dim_products(prd, cat).collect()}
    assert keys == {7: 1, 6: 2, 5: 3, 3: 4}
    sales = spark.createDataFrame(
        [("SO1", "x-1", 1, 20200101, 20200102, 20200103, D("2"), 1, D("2"))], BRONZE["crm_sales_details"]
    )
    customers = spark.createDataFrame([(1, 10)], "customer_id bigint, customer_key bigint")
    fact = gold.fact_sales(silver.clean_sales(sales), gold.dim_products(prd, cat), customers)
    assert sorted(r.product_key for r in fact.collect()) == [2, 4]


def _customers(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_cust_info"])


def test_newest_customer_version_wins(spark):
    d = dt.date
    bronze = _customers(spark, [
        (1, "K1", "old", "x", "S", "F", d(2020, 1, 1)),
        (1, "K1", "new", "x", "M", "M", d(2021, 1, 1)),
        (1, "K1", "none", "x", "S", "F", None),
        (2, "K2", "b", "x", "S", "F", d(2021, 1, 1)),
        (2, "K2", "a", "x", "S", "F", d(2021, 1, 1)),
        (None, "K3", "gone", "x", "S", "F", d(2021, 1, 1)),
        (0, "K0", "zero", "x", "S", "F", None),
    ])
    out = {r.cst_id: r.cst_firstname for r in silver.clean_customers(bronze, AS_OF).collect()}
    assert out == {1: "new", 2: "a", 0: "zero"}


def test_customer_dimension_lookups(spark):
    d = dt.date
    cust = silver.clean_customers(_customers(spark, [
        (1, "ck1", "A", "B", "S", "n", d(2020, 1, 1)),
        (2, "CK2", "C", "D", "M", "F", d(2020, 1, 1)),
    ]), AS_OF)
    demo = silver.clean_demographics(spark.createDataFrame(
        [("NASCK1", d(1980, 1, 1), "M"), ("CK1", d(1970, 1, 1), "F")], BRONZE["erp_cust_az12"]), AS_OF)
    loc = silver.clean_locations(spark.createDataFrame(
        [("CK-1", "US"), ("ck-1", " Canada "), ("CK-9", "DE")], BRONZE["erp_loc_a101"]))
    dim = {r.customer_id: r for r in gold.dim_customers(cust, demo, loc).collect()}
    assert dim[1].birth_date == d(1970, 1, 1) and dim[1].gender == "Female" and dim[1].country == "Canada"
    assert dim[2].birth_date is None and dim[2].country is None and dim[2].gender == "Female"
    assert sorted(r.customer_key for r in dim.values()) == [1, 2]


def test_unknown_sale_is_kept(spark):
    sales = silver.clean_sales(spark.createDataFrame(
        [("SO9", "NOPE", 42, 20200101, 20200102, 20200103, D("5"), 1, D("5"))], BRONZE["crm_sales_details"]))
    products = spark.createDataFrame([], "product_key bigint, product_number string")
    customers = spark.createDataFrame([], "customer_id bigint, customer_key bigint")
    row = gold.fact_sales(sales, products, customers).first()
    assert (row.order_number, row.product_key, row.customer_key) == ("SO9", None, None)


def test_fill_nulls_keeps_type(spark):
    df = spark.createDataFrame([(1, None), (2, D("-5"))], "prd_id bigint, prd_cost decimal(18,2)")
    out = cleanse.fill_nulls(df, {"prd_cost": 0})
    assert dict(out.dtypes)["prd_cost"] == "decimal(18,2)"
    assert sorted(r.prd_cost for r in out.collect()) == [D("-5.00"), D("0.00")]


def _calendar_date(v):
    text = str(v)
    if v == 0 or len(text) != 8:
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def test_int_dates_agree_with_the_calendar(spark):
    import random

    rng = random.Random(7)
    values = [rng.randrange(-99_999_999, 199_999_999) for _ in range(3000)]
    values += [rng.randrange(10_000_000, 99_999_999) for _ in range(3000)]
    values += [y * 10000 + m * 100 + d for y in (1000, 1900, 2000, 2023, 2024, 9999) for m in range(0, 14) for d in (0, 1, 28, 29, 30, 31, 32)]
    values += [-1_000_000, -9_999_999, 9_999_999, 10_000_000, 99_999_999, 100_000_000]
    got = _apply(spark, values, sf.parse_int_date("v"), "bigint")
    assert got == [_calendar_date(v) for v in values]
