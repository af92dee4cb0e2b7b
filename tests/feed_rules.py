"""Plain-Python statement of the reading-message rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re

_NUMERIC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def load_object(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if not isinstance(v, dict) or not v:
        return None
    return v


def whole(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return int(x) if math.isfinite(x) and x == math.floor(x) else None
    if isinstance(x, str) and _INTEGER.match(x):
        return int(x.strip())
    return None


def finite(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        v = float(x)
    elif isinstance(x, str) and _NUMERIC.match(x):
        v = float(x.strip())
    else:
        return None
    return v if math.isfinite(v) else None


def judge(body, known_ids):
    """(equipment_id, current_temp, error) of one reading message."""
    obj = load_object(body)
    if obj is None:
        return None, None, "invalid_body"
    eid = whole(obj.get("equipment_id"))
    temp = finite(obj.get("current_temp"))
    if obj.get("equipment_id") is None:
        err = "missing_id"
    elif eid is None:
        err = "id_not_integer"
    elif eid <= 0:
        err = "id_not_positive"
    elif obj.get("current_temp") is None:
        err = "missing_temp"
    elif temp is None:
        err = "temp_not_number"
    elif temp < -273.15:
        err = "temp_too_low"
    elif temp > 200:
        err = "temp_too_high"
    elif eid not in known_ids:
        err = "unknown_equipment"
    else:
        err = None
    return eid, temp, err


def fold(name: str) -> str:
    """Case- and accent-insensitive key of a name."""
    import unicodedata
    decomposed = unicodedata.normalize("NFKD", name.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def request_fields(body):
    """(is_object, {key: (present, value)}) of a registration or patch body."""
    obj = load_object(body)
    if obj is None:
        return False, {}
    return True, {k: (k in obj, obj.get(k)) for k in ("name", "max_temp_threshold", "location")}


def text(x):
    return x if isinstance(x, str) else None


def threshold_error(present_value):
    present, value = present_value
    if not present or value is None:
        return "threshold_missing"
    v = finite(value)
    if v is None:
        return "threshold_not_number"
    if v < -273.15:
        return "threshold_too_low"
    if v > 200:
        return "threshold_too_high"
    return None


def judge_registrations(rows, registered_names):
    """{seq: (error, name, threshold, location)} for (seq, body) rows."""
    taken = {fold(n) for n in registered_names}
    out = {}
    for seq, body in sorted(rows, key=lambda r: r[0]):
        ok, f = request_fields(body)
        name = (text(f["name"][1]) or "").strip() if ok else ""
        loc = (text(f["location"][1]) or "").strip() if ok else ""
        if not ok:
            err = "invalid_body"
        elif not name:
            err = "name_empty"
        elif len(name) > 100:
            err = "name_too_long"
        elif threshold_error(f["max_temp_threshold"]):
            err = threshold_error(f["max_temp_threshold"])
        elif not loc:
            err = "location_empty"
        elif len(loc) > 100:
            err = "location_too_long"
        elif fold(name) in taken:
            err = "name_taken"
        else:
            err = None
            taken.add(fold(name))
        out[seq] = (err, name if err is None else None,
                    finite(f["max_temp_threshold"][1]) if err is None else None,
                    loc if err is None else None)
    return out


def judge_patches(rows, registry):
    """Outcomes {seq: error} and the new registry {id: (name, threshold, location)}."""
    before = {fold(name): eid for eid, (name, _, _) in registry.items()}
    claims = {}
    current = dict(registry)
    outcomes = {}
    for seq, target, body in sorted(rows, key=lambda r: r[0]):
        ok, f = request_fields(body)
        err = None
        if target <= 0:
            err = "id_not_positive"
        elif not ok:
            err = "invalid_body"
        elif target not in registry:
            err = "unknown_equipment"
        name = loc = None
        if err is None:
            has_name, raw_name = f["name"]
            name = (text(raw_name) or "").strip() if has_name else None
            has_loc, raw_loc = f["location"]
            loc = (text(raw_loc) or "").strip() if has_loc else None
            if has_name and name and len(name) > 100:
                err = "name_too_long"
            elif f["max_temp_threshold"][0] and threshold_error(f["max_temp_threshold"]):
                err = threshold_error(f["max_temp_threshold"])
            elif has_loc and not loc:
                err = "location_empty"
            elif has_loc and len(loc) > 100:
                err = "location_too_long"
            elif not (name or f["max_temp_threshold"][0] or has_loc):
                err = "nothing_to_update"
            elif name:
                k = fold(name)
                if before.get(k, target) != target or claims.get(k, target) != target:
                    err = "name_taken"
        outcomes[seq] = err
        if err is None:
            n, t, l_ = current[target]
            if name:
                n = name
                claims.setdefault(fold(name), target)
            if f["max_temp_threshold"][0]:
                t = finite(f["max_temp_threshold"][1])
            if f["location"][0]:
                l_ = loc
            current[target] = (n, t, l_)
    return outcomes, current


def normalize_document(body):
    """[(pos, id, name, threshold, location)] of one registry document."""
    try:
        v = json.loads(body) if body is not None else None
    except ValueError:
        return []
    if isinstance(v, dict):
        for key in ("equipment", "data", "items"):
            if key in v:
                items = v[key]
                break
        else:
            items = [v]
    elif isinstance(v, list):
        items = v
    else:
        return []
    if not isinstance(items, list):
        return []
    out = []

    def first(item, *keys):
        for k in keys:
            if item.get(k):
                return item[k]
        return None
    for pos, item in enumerate(items):
        if not isinstance(item, dict):
            continue
        raw = first(item, "Equipment_ID", "equipment_id", "id")
        eid = whole(raw)
        if eid is None:
            continue
        name = first(item, "Name", "name")
        thr = first(item, "Max_Temp_Threshold", "max_temp_threshold")
        loc = first(item, "Location", "location")
        out.append((pos, eid, name if name is not None else f"Equipment #{eid}",
                    float(thr) if thr is not None else 80.0,
                    loc if loc is not None else "Unknown"))
    return out
