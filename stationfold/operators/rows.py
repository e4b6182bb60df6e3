"""Row rules between the scan and the registry: normalisation, quarantine and load order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationfold.functions.postmile import with_trimmed_postmile
from stationfold.functions.text import station_name

# Station type codes and their descriptions, in code order.
STATION_TYPES = [
    ("CD", "Collector/Distributor"),
    ("CH", "Conventional Highway"),
    ("FF", "Freeway-Freeway connector"),
    ("FR", "Off Ramp"),
    ("HV", "HOV"),
    ("ML", "Mainline"),
    ("OR", "On Ramp"),
]
TYPE_CODES = [code for code, _ in STATION_TYPES]

# Stored text limits, in characters (Unicode code points).
NAME_MAX = 64
CAL_PM_MAX = 12
DIR_MAX = 2
TYPE_MAX = 4

NORMALIZED_SCHEMA = (
    "file_path string, line_no bigint, version date, station_id bigint, name string, cal_pm string, abs_pm double, "
    "latitude decimal(12,8), longitude decimal(12,8), segment_length decimal(12,6), district int, freeway_id int, "
    "freeway_dir string, vdstype string, lanes int"
)
NORMALIZED_COLUMNS = [field.split(" ")[0] for field in NORMALIZED_SCHEMA.split(", ")]


def load_order() -> Column:
    """The total order of accepted rows, ascending (version, file_path, line_no).

    It decides every first and last value of the registry, so arrival order never matters.
    """
    return F.struct(F.col("version"), F.col("file_path"), F.col("line_no"))


def normalize_rows(scanned: DataFrame) -> DataFrame:
    """Scanned rows with a usable id, projected to station attributes.

    Rows whose id is NULL or 0 are dropped. The name falls back through the user
    ids, the postmile is trimmed, and zero coordinates and lengths become NULL.
    """
    usable = scanned.where(F.col("station_id").isNotNull() & (F.col("station_id") != 0))
    return with_trimmed_postmile(usable, "state_pm", "cal_pm").select(
        "file_path",
        "line_no",
        "version",
        "station_id",
        station_name(*[F.col(c) for c in ["name", "user_id_1", "user_id_2", "user_id_3", "user_id_4"]]).alias("name"),
        "cal_pm",
        "abs_pm",
        F.nullif(F.col("latitude"), F.lit(0)).alias("latitude"),
        F.nullif(F.col("longitude"), F.lit(0)).alias("longitude"),
        F.nullif(F.col("length"), F.lit(0)).alias("segment_length"),
        "district",
        F.col("fwy").alias("freeway_id"),
        F.col("dir").alias("freeway_dir"),
        F.col("type").alias("vdstype"),
        "lanes",
    )


def rejection_reasons() -> Column:
    """Distinct codes of every storage rule a normalised row breaks, ascending."""
    rules = [
        ("missing_fwy", F.col("freeway_id").isNull()),
        ("missing_district", F.col("district").isNull()),
        ("missing_abs_pm", F.col("abs_pm").isNull()),
        ("missing_lanes", F.col("lanes").isNull()),
        ("missing_state_pm", F.col("cal_pm").isNull()),
        ("missing_name", F.col("name").isNull()),
        ("unknown_type", F.col("vdstype").isNull() | ~F.col("vdstype").isin(*TYPE_CODES)),
        ("name_too_long", F.char_length("name") > NAME_MAX),
        ("cal_pm_too_long", F.char_length("cal_pm") > CAL_PM_MAX),
        ("dir_too_long", F.char_length("freeway_dir") > DIR_MAX),
    ]
    flagged = F.array(*[F.when(rule, F.lit(code)) for code, rule in rules])
    return F.array_sort(F.array_compact(flagged))


def with_reasons(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn("reasons", rejection_reasons())


def quarantined_of(flagged: DataFrame) -> DataFrame:
    """Rows of :func:`with_reasons` output that break at least one rule."""
    return flagged.where(F.size("reasons") > 0).select("file_path", "line_no", "station_id", "version", "reasons")


def accepted_of(flagged: DataFrame) -> DataFrame:
    """Rows of :func:`with_reasons` output that break no rule."""
    return flagged.where(F.size("reasons") == 0).select(*NORMALIZED_COLUMNS)


def quarantined_rows(normalized: DataFrame) -> DataFrame:
    """Rows that cannot be stored, with every reason; the rest of their file still loads."""
    return quarantined_of(with_reasons(normalized))


def accepted_rows(normalized: DataFrame) -> DataFrame:
    """Rows that break no storage rule: the only rows that feed the registry."""
    return accepted_of(with_reasons(normalized))
