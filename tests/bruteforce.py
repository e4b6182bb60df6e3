"""Plain-Python versions of the registry rules, written row by row for clarity, not speed.

Tests run the same inputs through these and through the Spark jobs and compare
the results exactly.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NAME_PATTERN = re.compile(r"d[0-9]{2}_text_meta_[0-9]{4}_[0-9]{2}_[0-9]{2}.txt")
DATE_PATTERN = re.compile(r"([0-9]{4})_([0-9]{2})_([0-9]{2})")
TYPES = {"CD", "CH", "FF", "FR", "HV", "ML", "OR"}
FIELDS = [
    ("station_id", "bigint"), ("fwy", "int"), ("dir", "string"), ("district", "int"), ("county", "int"),
    ("city", "int"), ("state_pm", "string"), ("abs_pm", "double"), ("latitude", "dec8"), ("longitude", "dec8"),
    ("length", "dec6"), ("type", "string"), ("lanes", "int"), ("name", "string"), ("user_id_1", "string"),
    ("user_id_2", "string"), ("user_id_3", "string"), ("user_id_4", "string"),
]
_INT = re.compile(r"^[+-]?[0-9]+$")
_FLOAT = re.compile(r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$")


def name_date(text: str):
    m = DATE_PATTERN.search(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def parse(value: str | None, kind: str):
    if value is None or kind == "string":
        return value
    s = value.strip()
    if kind in ("int", "bigint"):
        if not _INT.match(s):
            return None
        n = int(s)
        limit = 2**31 if kind == "int" else 2**63
        return n if -limit <= n < limit else None
    if not _FLOAT.match(s):
        return None
    if kind == "double":
        return float(s.replace("Infinity", "inf"))
    if "NaN" in s or "Infinity" in s:
        return None
    scale = 8 if kind == "dec8" else 6
    try:
        d = Decimal(s).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if len(d.as_tuple().digits) <= 12 else None


def candidates(files):
    """(path, digest, version, content) of dated snapshot files, first path per digest."""
    best = {}
    for path, content in files:
        if not NAME_PATTERN.search(path):
            continue
        version = name_date(path.rsplit("/", 1)[-1])
        if version is None:
            continue
        digest = hashlib.md5(content).hexdigest()
        if digest not in best or path < best[digest][0]:
            best[digest] = (path, digest, version, content)
    return list(best.values())


def scan(files):
    out = []
    for path, _digest, version, content in candidates(files):
        if path.endswith(".gz"):
            try:
                content = gzip.decompress(content)
            except (OSError, EOFError):
                continue
        text = content.decode("utf-8", errors="replace")
        for i, line in enumerate(text.split("\n")):
            if line.endswith("\r"):
                line = line[:-1]
            if i == 0 or line == "":
                continue
            parts = line.split("\t")
            row = {"file_path": path, "line_no": i + 1, "version": version}
            for j, (name, kind) in enumerate(FIELDS):
                raw = parts[j] if j < len(parts) else None
                row[name] = parse(None if raw == "" else raw, kind)
            out.append(row)
    return out


def trim_postmile(s: str | None) -> str | None:
    if s is None:
        return None
    if not re.search(r"[0-9]", s):
        return "0."
    prefix = re.match(r"^([^0-9]*)", s).group(1)
    if prefix.endswith("."):
        prefix = prefix[:-1]
    numeral = re.match(r"^[^0-9]*?(\.[0-9]+|[0-9]+(?:\.[0-9]*)?)", s).group(1)
    text = "%.3f" % float(numeral)
    return prefix + text.rstrip("0")


def _usable(v):
    return v if v is not None and v != "0" else None


def normalize(scanned):
    out = []
    for r in scanned:
        if r["station_id"] is None or r["station_id"] == 0:
            continue
        name = next((v for v in (r["name"], r["user_id_1"], r["user_id_2"], r["user_id_3"]) if _usable(v) is not None), r["user_id_4"])
        out.append(
            {
                "file_path": r["file_path"], "line_no": r["line_no"], "version": r["version"],
                "station_id": r["station_id"], "name": name, "cal_pm": trim_postmile(r["state_pm"]),
                "abs_pm": r["abs_pm"],
                "latitude": None if r["latitude"] in (None, 0) else r["latitude"],
                "longitude": None if r["longitude"] in (None, 0) else r["longitude"],
                "segment_length": None if r["length"] in (None, 0) else r["length"],
                "district": r["district"], "freeway_id": r["fwy"], "freeway_dir": r["dir"],
                "vdstype": r["type"], "lanes": r["lanes"],
            }
        )
    return out


def reasons(r) -> list[str]:
    found = []
    for code, col in [
        ("missing_fwy", "freeway_id"), ("missing_district", "district"), ("missing_abs_pm", "abs_pm"),
        ("missing_lanes", "lanes"), ("missing_state_pm", "cal_pm"), ("missing_name", "name"),
    ]:
        if r[col] is None:
            found.append(code)
    if r["vdstype"] not in TYPES:
        found.append("unknown_type")
    for code, col, limit in [("name_too_long", "name", 64), ("cal_pm_too_long", "cal_pm", 12), ("dir_too_long", "freeway_dir", 2)]:
        if r[col] is not None and len(r[col]) > limit:
            found.append(code)
    return sorted(found)


def accepted(normalized):
    rows = [r for r in normalized if not reasons(r)]
    return sorted(rows, key=lambda r: (r["version"], r["file_path"].encode(), r["line_no"]))


def by_station(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["station_id"]].append(r)
    return groups


def fold(rows):
    """Station registry rows keyed by station id (rows must be in load order)."""
    out = {}
    for sid, rs in by_station(rows).items():
        last, first = rs[-1], rs[0]
        lat = next((r["latitude"] for r in reversed(rs) if r["latitude"] is not None), None)
        lon = next((r["longitude"] for r in reversed(rs) if r["longitude"] is not None), None)
        versions = {r["version"] for r in rs}
        out[sid] = (
            sid, last["name"], last["cal_pm"], last["abs_pm"], lat, lon, first["district"], first["freeway_id"],
            first["freeway_dir"], last["vdstype"], min(versions), max(versions), len(versions),
        )
    return out


def versions(rows):
    out = {}
    for r in rows:
        key = (r["station_id"], r["version"])
        if key not in out:
            out[key] = (r["station_id"], r["version"], r["lanes"], r["segment_length"])
    return out


def points(rows):
    """(station_id -> (lon, lat, located_on)) walking each station's rows with carried axes."""
    out = {}
    for sid, rs in by_station(rows).items():
        lat = lon = None
        for r in rs:
            lat = r["latitude"] if r["latitude"] is not None else lat
            lon = r["longitude"] if r["longitude"] is not None else lon
            if lat is not None and lon is not None:
                out[sid] = (float(lon), float(lat), r["version"])
                break
    return out


def asof(readings, version_rows):
    """(station_id, ts, version, lanes, segment_length) per reading, as-of the latest version at or before ts."""
    per = defaultdict(list)
    for sid, ver, lanes, length in version_rows:
        per[sid].append((ver, lanes, length))
    for v in per.values():
        v.sort()
    out = []
    for sid, ts in readings:
        chosen = (None, None, None)
        for ver, lanes, length in per.get(sid, []):
            if dt.datetime.combine(ver, dt.time()) <= ts:
                chosen = (ver, lanes, length)
        out.append((sid, ts) + chosen)
    return out
