import random

from pyspark.sql import functions as F

from stationfold.functions.postmile import postmile_numeric, trim_postmile, with_trimmed_postmile

CASES = [
    ("19.230", "19.23"),
    ("R12.3456789", "R12.346"),
    ("10", "10."),
    ("0", "0."),
    ("12.5L", "12.5"),
    ("1.0005", "1."),
    ("R", "0."),
    (".415", "0.415"),
    ("R.5", "R0.5"),
    ("T87.610", "T87.61"),
    ("0.0625", "0.062"),
    ("2.0625", "2.062"),
    (None, None),
]


def test_trim_postmile_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    col_version = [r[0] for r in df.select(trim_postmile(F.col("s"))).collect()]
    staged = [r["t"] for r in with_trimmed_postmile(df, "s", "t").collect()]
    expected = [e for _, e in CASES]
    assert col_version == expected
    assert staged == expected


def test_rounding_matches_c_format_on_ties(spark):
    rng = random.Random(7)
    values = [f"{rng.randint(0, 999)}.{rng.randint(0, 999):03d}5" for _ in range(3000)]
    values += [f"{rng.uniform(0, 500):.7f}" for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["t"] for r in with_trimmed_postmile(df, "s", "t").collect()]
    want = [("%.3f" % float(v)).rstrip("0") for v in values]
    assert got == want


def test_postmile_numeric(spark):
    df = spark.createDataFrame([("R12.5",), (".",), ("10.",), ("0.415",), (None,)], "s string")
    got = [r[0] for r in df.select(postmile_numeric(F.col("s")).cast("string")).collect()]
    assert got == ["12.500", None, "10.000", "0.415", None]
