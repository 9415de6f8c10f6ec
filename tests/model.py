"""A slow, row-by-row model of the event fact for checking the Spark jobs.

It follows the written definitions directly (pool parameters per event, look
back over every earlier event of the session, scan every event of the visitor)
with plain Python loops, so it shares no code path with the Spark plans except
the FarmHash routine, which is checked against an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq

from clickfold.functions.fingerprint import fingerprint64_text

GEO = ["continent", "sub_continent", "country", "region", "city", "metro"]
DEVICE = [
    ("category",),
    ("operating_system",),
    ("operating_system_version",),
    ("web_info", "browser"),
    ("browser",),
    ("browser_version",),
    ("language",),
    ("mobile_brand_name",),
    ("mobile_model_name",),
]
KEYS = {
    "param_source": "source",
    "param_medium": "medium",
    "param_campaign": "campaign",
    "user_id_param": "login_id",
    "user_company": "company",
    "user_plan": "plan",
    "is_pro_user_flag": "is_pro",
    "page_location": "page_location",
}


def load_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _get(d, *path):
    for p in path:
        if d is None:
            return None
        d = d.get(p)
    return d


def grain(row: dict) -> tuple:
    return (
        row["user_pseudo_id"],
        row["event_timestamp"],
        row["event_name"],
        row["event_date"],
        row["platform"],
        row["stream_id"],
        row["event_value_in_usd"],
        *[_get(row, "geo", g) for g in GEO],
        *[_get(row, "device", *p) for p in DEVICE],
    )


GRAIN_NAMES = [
    "user_pseudo_id",
    "event_timestamp",
    "event_name",
    "event_date",
    "platform",
    "stream_id",
    "event_value_in_usd",
] + ["geo_" + g for g in GEO] + [
    "device_category",
    "device_operating_system",
    "device_operating_system_version",
    "device_web_info_browser",
    "device_browser",
    "device_browser_version",
    "device_language",
    "device_mobile_brand_name",
    "device_mobile_model_name",
]


def parse_int_text(s: str | None) -> int | None:
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    if -(2**63) <= v < 2**63:
        return v
    return None


def _max(values):
    vals = [v for v in values if v is not None]
    return max(vals) if vals else None


def pivot(rows: list[dict]) -> list[dict]:
    pooled: dict[tuple, list] = defaultdict(list)
    for r in rows:
        pooled[grain(r)].extend(r["event_params"] or [])
    events = []
    for g, params in pooled.items():
        e = dict(zip(GRAIN_NAMES, g))
        sess = []
        for p in params:
            if p["key"] == "ga_session_id":
                v = p["value"] or {}
                iv = v.get("int_value")
                sess.append(iv if iv is not None else parse_int_text(v.get("string_value")))
        e["session_id"] = _max(sess)
        for col, key in KEYS.items():
            e[col] = _max((p["value"] or {}).get("string_value") for p in params if p["key"] == key)
        events.append(e)
    return events


def attribute(events: list[dict]) -> None:
    sessions: dict[tuple, list] = defaultdict(list)
    for e in events:
        sessions[(e["user_pseudo_id"], e["session_id"])].append(e)
    for members in sessions.values():
        for e in members:
            for out, src in (
                ("source_final", "param_source"),
                ("medium_final", "param_medium"),
                ("campaign_final", "param_campaign"),
            ):
                best = None
                for f in members:
                    if f[src] is None or f["event_timestamp"] > e["event_timestamp"]:
                        continue
                    cand = (f["event_timestamp"], f[src])
                    if best is None or cand > best:
                        best = cand
                e[out] = best[1] if best else None


def stitch(events: list[dict]) -> None:
    best: dict = {}
    for e in events:
        v = e["user_id_param"]
        k = e["user_pseudo_id"]
        if v is not None and (best.get(k) is None or v > best[k]):
            best[k] = v
    for e in events:
        e["user_id"] = best.get(e["user_pseudo_id"])


def host(url):
    if url is None:
        return None
    for scheme in ("http://", "https://"):
        if url.startswith(scheme):
            rest = url[len(scheme):].split("/")[0]
            return rest or None
    return None


def clean(url):
    return None if url is None else url.split("?")[0]


def path(url):
    if url is None:
        return None
    for i in range(len(url)):
        for scheme in ("http://", "https://"):
            if url.startswith(scheme, i):
                j = i + len(scheme)
                k = j
                while k < len(url) and url[k] != "/":
                    k += 1
                if k > j and k < len(url):
                    return url[k:]
    return None


def na(value):
    return "N/A" if value is None else value


def key(text: str | None) -> int | None:
    if text is None:
        return None
    return abs(fingerprint64_text(text))


def fact(rows: list[dict]) -> list[dict]:
    events = pivot(rows)
    attribute(events)
    stitch(events)
    out = []
    for e in events:
        loc = e["page_location"]
        vis, ts, name = e["user_pseudo_id"], e["event_timestamp"], e["event_name"]
        f = {
            "fact_id": key(None if None in (vis, ts, name) else f"{vis}{ts}{name}"),
            "traffic_sk": key(
                "|".join(
                    [
                        e["source_final"] if e["source_final"] is not None else "(direct)",
                        e["medium_final"] if e["medium_final"] is not None else "(none)",
                        e["campaign_final"] if e["campaign_final"] is not None else "(not set)",
                    ]
                )
            ),
            "geo_sk": key("|".join(na(e["geo_" + g]) for g in GEO)),
            "device_sk": key("|".join(na(e[c]) for c in GRAIN_NAMES[13:])),
            "event_sk": key(name if name is not None else "Unknown"),
            "page_sk": key("|".join([na(host(loc)), na(clean(loc)), na(path(loc))])),
            "date_sk": e["event_date"],
            "user_id": e["user_id"],
            "user_company": e["user_company"],
            "user_plan": e["user_plan"],
            "is_pro_user_flag": e["is_pro_user_flag"],
            "event_date_parsed": dt.datetime.strptime(e["event_date"], "%Y%m%d").date(),
            "event_timestamp": ts,
            "event_ts_utc": dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ts),
            "user_pseudo_id": vis,
            "platform": e["platform"],
            "stream_id": e["stream_id"],
            "event_name": name,
            "event_value_in_usd": e["event_value_in_usd"],
            "traffic_source_source": e["source_final"],
            "traffic_source_medium": e["medium_final"],
            "traffic_source_name": e["campaign_final"],
            **{"geo_" + g: e["geo_" + g] for g in GEO},
            "page_url_clean": clean(loc),
            "hostname": host(loc),
            "session_id": e["session_id"],
        }
        out.append(f)
    return out
