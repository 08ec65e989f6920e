"""A plain-Python model of the pipeline, row by row, for checking the Spark
plans on small inputs.  It is written from the rules, not from the plans:
``json`` parses lines, loops fold history, and ``re`` checks the contract."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

RESERVED = {"ingestion_timestamp", "batch_id", "batch_offset", "metadata", "etl_metadata"}
WHITE_SPACE = set("\t\n\x0b\x0c\r \x85\xa0     　") | {chr(c) for c in range(0x2000, 0x200B)}
OPEN = "9999-12-31 23:59:59"


class Malformed(ValueError):
    pass


def _no_constants(name):
    raise Malformed(name)


def parse_line(line: str):
    """('blank', None), ('object', dict) or ('malformed', None)."""
    if line.strip() == "":
        return "blank", None
    try:
        obj = json.loads(line, parse_constant=_no_constants)
    except (ValueError, Malformed):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    return "object", obj


def has_text(s: str) -> bool:
    return any(ch not in WHITE_SPACE for ch in s)


def decisions(deliveries: list[dict], lines_by_delivery: dict[int, list[tuple[int, str]]]) -> dict[int, str]:
    out = {}
    loaded_batches = set()
    for d in sorted(deliveries, key=lambda r: r["delivered_at"]):
        key = (d["entity"], d["batch_id"])
        if key in loaded_batches:
            out[d["delivery_id"]] = "skipped_loaded"
            continue
        kinds = [parse_line(l)[0] for _, l in lines_by_delivery.get(d["delivery_id"], [])]
        if "malformed" in kinds:
            out[d["delivery_id"]] = "refused_malformed"
        elif all(k == "blank" for k in kinds):
            out[d["delivery_id"]] = "empty"
        else:
            out[d["delivery_id"]] = "loaded"
            loaded_batches.add(key)
    return out


def raw_rows(deliveries, lines_by_delivery, decided):
    rows = []
    for d in deliveries:
        if decided[d["delivery_id"]] != "loaded":
            continue
        for line_no, line in sorted(lines_by_delivery.get(d["delivery_id"], [])):
            kind, obj = parse_line(line)
            if kind != "object":
                continue
            lin = obj.get("etl_metadata")
            payload = {k: v for k, v in obj.items() if k not in RESERVED}
            rows.append({
                "entity": d["entity"], "batch_id": d["batch_id"], "batch_offset": line_no,
                "ingestion_timestamp": d["delivered_at"], "payload": payload,
                "metadata": lin if isinstance(lin, dict) else {},
                "lineage_kind": "missing" if "etl_metadata" not in obj else "null" if lin is None else "object" if isinstance(lin, dict) else "other",
            })
    return rows


def _num_text(v):
    return json.dumps(v)


def key_string(v):
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return _num_text(v)
    return None


def key_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v.is_integer() and -2**31 <= v < 2**31 else None
    if isinstance(v, str):
        m = re.fullmatch(r"[\s]*([+-]?[0-9]+)[\s]*", v)
        if m:
            n = int(m.group(1))
            return n if -2**31 <= n < 2**31 else None
    return None


KEYS = {"customer_profile": ["source_type", "source_id"], "membership": ["source_type", "source_id", "program_id", "membership_id"]}


def keys_of(row):
    p = row["payload"]
    out = {}
    for k in KEYS[row["entity"]]:
        out[k] = key_int(p.get(k)) if k == "program_id" else key_string(p.get(k))
    valid = all(v is not None and (not isinstance(v, str) or has_text(v)) for v in out.values())
    return out, valid


def history(rows, runs):
    """Versions of one entity after every run; ``runs`` are (run_id, started_at)."""
    runs = sorted(runs, key=lambda r: r[1])
    def run_of(ts):
        for rid, st in runs:
            if st > ts:
                return rid
        return None
    valid = []
    for r in rows:
        keys, ok = keys_of(r)
        rid = run_of(r["ingestion_timestamp"])
        if ok and rid is not None:
            valid.append(dict(r, key=tuple(keys.values()), run_id=rid))
    # watermark / new_raw per run
    sched = []
    for i, (rid, st) in enumerate(runs):
        prev = runs[i - 1][1] if i else None
        wm = max((v["ingestion_timestamp"] for v in valid if prev is not None and v["ingestion_timestamp"] < prev), default=None)
        new = any((wm is None or r["ingestion_timestamp"] > wm) and r["ingestion_timestamp"] < st for r in rows)
        sched.append((rid, st, wm, new))
    eff = [s for s in sched if s[3]]
    last_run = eff[-1][0] if eff else None
    by_key = defaultdict(list)
    for v in valid:
        by_key[v["key"]].append(v)
    out = []
    for key, vs in by_key.items():
        vs.sort(key=lambda v: (v["ingestion_timestamp"], v["batch_offset"]))
        changed = any(True for _ in ())
        acts = []
        for i, v in enumerate(vs):
            if i == 0:
                a = "INSERT"
            else:
                a = "NOOP" if vs[i - 1]["payload"] == v["payload"] else "UPDATE"
            acts.append(a)
        changed = any(a != "NOOP" and v["run_id"] == last_run for a, v in zip(acts, vs))
        for i, (a, v) in enumerate(zip(acts, vs)):
            last = i == len(vs) - 1
            out.append(dict(v, action=a, status="CURRENT" if last else "HISTORICAL",
                            valid_from=v["ingestion_timestamp"], valid_to=None if last else vs[i + 1]["ingestion_timestamp"],
                            delta=last and changed, position=i + 1, key_rows=len(vs)))
    return out, sched
