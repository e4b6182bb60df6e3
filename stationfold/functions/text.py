"""Text expressions: file names, snapshot dates, station names and facility labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default name pattern of station snapshot files, matched anywhere in the full path:
# d, two digits, _text_meta_, a YYYY_MM_DD date, any one character, then txt.
SNAPSHOT_NAME_PATTERN = r"d[0-9]{2}_text_meta_[0-9]{4}_[0-9]{2}_[0-9]{2}.txt"

# A snapshot date as it appears in a file name.
NAME_DATE_PATTERN = r"([0-9]{4}_[0-9]{2}_[0-9]{2})"


def file_basename(path: Column) -> Column:
    """Text after the last ``/`` of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def date_from_name(text: Column) -> Column:
    """First ``YYYY_MM_DD`` in the text as a date; NULL if absent or impossible (such as Feb 30)."""
    found = F.regexp_extract(text, NAME_DATE_PATTERN, 1)
    return F.when(found != "", F.try_to_date(found, "yyyy_MM_dd"))


def usable_text(c: Column) -> Column:
    """The value unless it is NULL or exactly ``0``, which snapshots use for "no value"."""
    return F.when(c.isNotNull() & (c != F.lit("0")), c)


def station_name(name: Column, user_id_1: Column, user_id_2: Column, user_id_3: Column, user_id_4: Column) -> Column:
    """First usable value of name and user ids 1 to 3, else user id 4 as it is.

    Padding spaces are kept; only NULL and ``0`` fall through.
    """
    return F.coalesce(usable_text(name), usable_text(user_id_1), usable_text(user_id_2), usable_text(user_id_3), user_id_4)


def facility_label(freeway_id: Column, freeway_dir: Column) -> Column:
    """Freeway number followed by direction, as in ``101N``; NULL if either part is NULL."""
    return F.concat(freeway_id.cast("string"), freeway_dir)


def key_text(*cols: Column) -> Column:
    """Key columns as one text value, joined by ``|``, NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
