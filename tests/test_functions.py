import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.functions import mask_customer_id, normalize_category, quality_score
from orderpulse.functions.category import CATEGORY_ALIASES


def python_normalize(cat):
    """Plain-Python statement of the category rule, used as the expected answer."""
    if cat is None or cat == "":
        return "Unknown"
    upper = cat.strip().upper()
    if upper in CATEGORY_ALIASES:
        return CATEGORY_ALIASES[upper]
    out, previous_letter = [], False
    for ch in upper:
        out.append(ch.upper() if not previous_letter else ch.lower())
        previous_letter = ch.isalpha()
    return "".join(out)


def run_category(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(normalize_category("c")).collect()]


def test_known_category_cases(spark):
    assert run_category(spark, ["ELECT.", "app", "BEAUTY PRODUCTS", None]) == ["Electronics", "Apparel", "Beauty", "Unknown"]


def test_category_boundaries(spark):
    values = ["", "   ", "\tapp", "home-garden", "kid's 3d toys", " Sports\n", "ｅｌｅｃｔｒｏｎｉｃｓ"]
    assert run_category(spark, values) == [
        "Unknown", "", "Apparel", "Home-Garden", "Kid'S 3D Toys", "Sports", "Ｅｌｅｃｔｒｏｎｉｃｓ",
    ]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcAPPELECT.é ß-'3\t\nxyz")), max_size=12), min_size=1, max_size=20))
def test_category_matches_python(spark, values):
    assert run_category(spark, values) == [python_normalize(v) for v in values]


def test_mask_known_digest_and_boundaries(spark):
    df = spark.createDataFrame([("USER_123",), (None,), ("",), (" ",)], "c string")
    got = [r[0] for r in df.select(mask_customer_id("c")).collect()]
    assert got[0] == hashlib.sha256(b"USER_123").hexdigest()
    assert got[1] is None and got[2] is None
    assert got[3] == hashlib.sha256(b" ").hexdigest()


def score(spark, rows):
    schema = "c string, p string, q bigint, u double, d double"
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(quality_score("c", "p", "q", "u", "d")).collect()]


def test_quality_known_cases(spark):
    assert score(spark, [("C1", "P1", 10, 20.0, 0.1), (None, "P1", 10, 20.0, 0.1)]) == [1.0, 0.8]


def test_quality_boundaries(spark):
    rows = [
        ("C", "P", 0, 20.0, 0.1),
        ("C", "P", 1, 0.0, 0.1),
        ("C", "P", 1, 1.0, 1.0),
        ("C", "P", 1, 1.0, 1.5),
        ("C", "P", 1, 1.0, None),
        (None, None, None, None, None),
        ("", "", -1, -1.0, -0.5),
    ]
    assert score(spark, rows) == [0.7, 1.0, 1.0, 0.8, 0.9, 0.0, 0.0]


def test_category_over_odd_rows(spark, data_dir):
    odd = spark.read.parquet(f"{data_dir}/odd/order_events.parquet")
    values = [r[0] for r in odd.select("category").distinct().collect()]
    assert run_category(spark, values) == [python_normalize(v) for v in values]
