"""Plain-Python restatements of producer rules, for checking jobs on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os

import pyarrow.parquet as pq

DEFAULTS = {"vehicleType": "private", "direction": "East", "make": "Toyota", "model": "Camry",
            "year": 2020, "fuelType": "Hybrid", "cameraId": "Traffic-Cam-123"}
SCHEMAS = {
    "vehicle_data": ["id", "deviceId", "timestamp", "location", "speed", "direction", "make", "model",
                     "year", "fuelType"],
    "gps_data": ["id", "deviceId", "timestamp", "speed", "direction", "vehicleType"],
    "traffic_data": ["id", "deviceId", "cameraId", "location", "timestamp", "snapshot"],
    "weather_data": ["id", "deviceId", "location", "timestamp", "temperature", "weatherCondition",
                     "precipitation", "windSpeed", "humidity", "airQualityIndex"],
    "emergency_data": ["id", "deviceId", "incidentId", "type", "timestamp", "location", "status",
                       "description"],
}


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def readings(root: str) -> list[dict]:
    seen = {}
    for r in rows(root, "ticks"):
        seen.setdefault((r["deviceId"], r["seq"]), r)
    return list(seen.values())


def rid(name: str, device: str, seq: int) -> str:
    d = hashlib.md5(f"{name}:{device}:{seq}".encode()).hexdigest()
    return f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:]}"


def iso(ts: dt.datetime | None) -> str | None:
    if ts is None:
        return None
    ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.isoformat()  # six fraction digits, or none on a whole second


def defaulted(r: dict, devices: dict) -> dict:
    d = devices.get(r["deviceId"], {})
    out = dict(r)
    out["vehicleType"] = next((v for v in (r["vehicleType"], d.get("vehicleType"), DEFAULTS["vehicleType"])
                               if v is not None))
    for c in ("direction", "make", "model", "year", "fuelType"):
        out[c] = d.get(c) if d.get(c) is not None else DEFAULTS[c]
    out["cameraId"] = next(v for v in (r["cameraId"], d.get("homeCameraId"), DEFAULTS["cameraId"])
                           if v is not None)
    return out


def records(root: str) -> dict[tuple[str, str, int], dict]:
    """Expected record per (topic, deviceId, seq), values as decoded JSON would give."""
    devices = {d["deviceId"]: d for d in rows(root, "devices")}
    out = {}
    for r in readings(root):
        r = defaulted(r, devices)
        loc = None if r["latitude"] is None or r["longitude"] is None else [r["latitude"], r["longitude"]]
        src = {**r, "timestamp": iso(r["timestamp"]), "location": loc}
        for topic, fields in SCHEMAS.items():
            rec = {}
            for f in fields:
                if f == "id":
                    rec[f] = rid(topic, r["deviceId"], r["seq"])
                elif f == "incidentId":
                    rec[f] = rid("incident", r["deviceId"], r["seq"])
                elif f == "speed":
                    rec[f] = r["vehicleSpeed"] if topic == "vehicle_data" else r["gpsSpeed"]
                else:
                    rec[f] = src[f]
            out[(topic, r["deviceId"], r["seq"])] = rec
    return out


def same(a, b) -> bool:
    """Equality that treats NaN as equal to NaN, inside lists and dicts too."""
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(same(a[k], b[k]) for k in a)
    return a == b


# -- permissive JSON decoding, restated ------------------------------------------------

FEED_TYPES = {
    "vehicle_data": dict(id="s", deviceId="s", timestamp="t", location="s", speed="d", direction="s",
                         make="s", model="s", year="i", fuelType="s"),
    "gps_data": dict(id="s", deviceId="s", timestamp="t", speed="d", direction="s", vehicleType="s"),
    "traffic_data": dict(id="s", deviceId="s", cameraId="s", location="s", timestamp="t", snapshot="s"),
    "weather_data": dict(id="s", deviceId="s", location="s", timestamp="t", temperature="d",
                         weatherCondition="s", precipitation="d", windSpeed="d", humidity="i",
                         airQualityIndex="d"),
    "emergency_data": dict(id="s", deviceId="s", incidentId="s", type="s", timestamp="t", location="s",
                           status="s", description="s"),
}
_SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}


def first_object(value: bytes | None):
    """The first JSON value in the payload if it is an object, else None."""
    import json

    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def single_object(value: bytes | None):
    """The payload's object when it is exactly one JSON object, else None."""
    import json

    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj, end = json.JSONDecoder().raw_decode(text.lstrip())
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) and not text.lstrip()[end:].strip() else None


def _field(v, kind):
    import json

    if v is None:
        return None
    if kind == "s":
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    if kind == "d":
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        return _SPECIAL.get(v) if isinstance(v, str) else None
    if kind == "i":
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if -2**31 <= v < 2**31 else None
    if kind == "t":
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return dt.datetime.fromtimestamp(v, dt.timezone.utc)
        if isinstance(v, str):
            try:
                ts = dt.datetime.fromisoformat(v)
            except ValueError:
                return None
            return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)
        return None
    raise ValueError(kind)


def decode(topic: str, value: bytes | None) -> dict:
    obj = first_object(value) or {}
    return {name: _field(obj.get(name), kind) for name, kind in FEED_TYPES[topic].items()}


def decoded(root: str, topic: str, copies_once: bool = False) -> list[dict]:
    """Decoded messages of one topic, with partition, offset, key and broker_time.  Of
    copies, the one with the smallest partition and offset counts."""
    out, seen = [], set()
    for m in sorted(rows(root, "feed_messages"), key=lambda m: (m["partition"], m["offset"])):
        if m["topic"] != topic:
            continue
        ident = (m["key"], m["value"])
        if copies_once:
            if ident in seen:
                continue
            seen.add(ident)
        out.append({"partition": m["partition"], "offset": m["offset"], "key": m["key"],
                    "broker_time": m["timestamp"], **decode(topic, m["value"])})
    return out
