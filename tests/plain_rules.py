"""Pure-Python reference implementation of the JSON, date and text rules, independent of docsheaf."""

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal

import regex

ABSENT = object()
EPOCH = datetime(1970, 1, 1)
NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"


def parse_json_object(text):
    """Strictly parse a JSON object, preserving numeric precision; return None for other input."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    try:
        value = json.loads(
            text,
            parse_float=Decimal,
            parse_constant=int,
            object_pairs_hook=reject_duplicate_keys,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def canonicalize_json(value):
    """Return a canonical form of a JSON value, independent of formatting and key order."""
    if isinstance(value, dict):
        return (
            "object",
            sorted((name, canonicalize_json(member)) for name, member in value.items()),
        )
    if isinstance(value, list):
        return ("array", [canonicalize_json(element) for element in value])
    return (json_kind(value), value)


def compact(value):
    """Serialize a value as minified JSON, with uppercase hex digits in Unicode escapes."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\(?:u(....)|.)", lambda m: "\\u" + m[1].upper() if m[1] else m[0], text
    )


def at(value, path):
    for name in path.split("."):
        value = value.get(name, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def json_kind(value):
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    return "absent" if value is ABSENT else type_names.get(type(value), "number")


def infer_mapping_type(value):
    if isinstance(value, str):
        return "date" if instant(value) else "string"
    return {dict: "object", bool: "boolean", int: "long", Decimal: "double"}.get(
        type(value)
    )


def walk_json(obj, prefix=""):
    """Yield (path, value, array depth) for every nested value, including arrays and their elements."""

    def visit(value, path, depth):
        yield path, value, depth
        if isinstance(value, list):
            for element in value:
                yield from visit(element, path, depth + 1)
        elif isinstance(value, dict):
            yield from walk_json(value, path + ".")

    for name, value in (obj or {}).items():
        yield from visit(value, prefix + name, 0)


def string(value):
    return value if isinstance(value, str) else None


def number(value):
    return float(value) if json_kind(value) == "number" else None


def identifier(value):
    return str(value) if type(value) is int else string(value)


def is_numeric_string(value):
    return isinstance(value, str) and bool(
        re.fullmatch(NUMBER_PATTERN, value, re.ASCII)
    )


def to_integer(value, bits=64):
    if json_kind(value) == "number" or re.fullmatch(
        r"[+-]?[0-9]+", string(value) or ""
    ):
        return (
            int(value) if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1) else None
        )
    return None


def to_double(value):
    return float(value) if is_numeric_string(value) else number(value)


def to_boolean(value):
    if isinstance(value, bool):
        return value
    return {"true": True, "false": False}.get((string(value) or "").lower())


def instant(value):
    """Parse epoch milliseconds or an ISO 8601 string as a naive UTC datetime, or return None."""
    pattern = r"(\d{4})-(\d\d)-(\d\d)(?:T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?(Z|[+-]\d\d:\d\d)?)?"
    iso_match = re.fullmatch(pattern, string(value) or "", re.ASCII)
    try:
        if type(value) is int:
            return EPOCH + timedelta(milliseconds=value)
        if not iso_match:
            return None
        *datetime_parts, fraction, zone = iso_match.groups()
        hours, minutes = (
            (0, 0) if zone in (None, "Z") else map(int, zone[1:].split(":"))
        )
        if minutes > 59 or hours * 60 + minutes > 18 * 60:
            return None
        offset = timedelta(hours=hours, minutes=minutes) * (
            -1 if "-" in (zone or "") else 1
        )
        millis = int(((fraction or "") + "000")[:3])
        return (
            datetime(*(int(part or 0) for part in datetime_parts), millis * 1000)
            - offset
        )
    except (ValueError, OverflowError):
        return None


def tokens(value):
    return regex.findall(r"[\p{L}\p{N}_]+", (string(value) or "").lower())


def merge_patch(target, patch):
    if not (isinstance(target, dict) and isinstance(patch, dict)):
        return patch
    return target | {
        name: merge_patch(target.get(name), value) for name, value in patch.items()
    }
