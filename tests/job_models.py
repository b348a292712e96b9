"""Row-by-row reference models that produce the expected output of jobs not expressible in SQL.

Each model takes a function that loads a table's rows by name, sorted by the first column.
"""

import re
from base64 import b64encode
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from fnmatch import fnmatchcase
from fractions import Fraction

from tests.plain_rules import (
    ABSENT,
    EPOCH,
    NUMBER_PATTERN,
    parse_json_object,
    at,
    canonicalize_json,
    compact,
    identifier,
    instant,
    json_kind,
    infer_mapping_type,
    merge_patch,
    number,
    is_numeric_string,
    string,
    to_boolean,
    to_double,
    to_integer,
    tokens,
    walk_json,
)

MODELS = {}


def model(free_json=None, open_columns=()):
    """Register a reference model under its function name.

    Args:
        free_json: A JSON string column to compare by value, ignoring formatting.
        open_columns: Columns with implementation-defined values, excluded from comparison.
    """

    def register(func):
        MODELS[func.__name__] = (func, free_json, open_columns)
        return func

    return register


def document_key(row):
    return row["index_name"], row["type_name"], row["doc_id"]


def documents(table):
    return [
        (row, parse_json_object(row["doc_json"]) or {}) for row in table("doc_store")
    ]


def events(table):
    parsed = [(row, parse_json_object(row["payload"])) for row in table("log_feed")]
    return [(row, event) for row, event in parsed if event is not None]


def cells(row, count):
    return [
        cell or None for cell in (row["raw_line"].split("\t") + [""] * count)[:count]
    ]


@model()
def load_delimited_artists(table):
    stored = {}
    for row in table("artist_lines"):
        raw_id, name, url, picture, raw_timestamp = cells(row, 5)
        artist_id = to_integer(raw_id)
        links = {"url": url, "picture": picture}
        if (
            artist_id is not None
            and name
            and (raw_timestamp is None or instant(raw_timestamp))
        ):
            stored[artist_id] = (
                artist_id,
                name,
                links,
                instant(raw_timestamp),
                row["line_no"],
            )
    return stored.values()


@model()
def load_compound_cells(table):
    for row in table("artist_lines"):
        rid, *_, mapids, rdata = cells(row, 7)
        entries = {}
        for entry in (rdata or "").split(","):
            key, colon, value = entry.partition(":")
            entries.setdefault(to_integer(key), value if colon else None)
        entries.pop(None, None)
        yield (
            row["line_no"],
            to_integer(rid),
            mapids and [to_integer(element) for element in mapids.split(",")],
            rdata and [{"key": key, "value": entries[key]} for key in sorted(entries)],
        )


@model()
def load_json_lines(table):
    rows_by_id = defaultdict(list)
    for row, event in events(table):
        if doc_id := identifier(event.get("id")):
            rows_by_id[doc_id].append(row)
    for doc_id, rows in rows_by_id.items():
        yield doc_id, rows[-1]["line_id"], rows[-1]["payload"], len(rows)


@model()
def load_logs_by_day(table):
    stored = {}
    for row, event in events(table):
        doc_id, timestamp = identifier(event.get("id")), instant(
            event.get("@timestamp")
        )
        if doc_id and timestamp:
            resource = f"logs/{timestamp.year:04}.{timestamp:%m.%d}"
            stored[resource, doc_id] = (
                resource,
                doc_id,
                row["line_id"],
                row["host_name"],
                timestamp,
            )
    return stored.values()


@model()
def load_json_auto_mapping(table):
    validators = {
        "object": lambda value: isinstance(value, dict),
        "string": lambda value: not isinstance(value, dict),
        "boolean": lambda value: to_boolean(value) is not None,
        "long": lambda value: json_kind(value) == "number" or is_numeric_string(value),
        "double": lambda value: json_kind(value) == "number"
        or is_numeric_string(value),
        "date": lambda value: infer_mapping_type(value) in ("date", "long"),
    }
    mapping = {}
    for row in table("log_feed"):
        event = parse_json_object(row["payload"])
        conflicts = set()
        for path, value, _ in walk_json(event):
            if (field_type := infer_mapping_type(value)) and not validators[
                mapping.setdefault(path, field_type)
            ](value):
                conflicts.add(path)
        conflict_paths = None if event is None else sorted(conflicts)
        yield row["line_id"], conflict_paths == [], conflict_paths


@model(open_columns=["doc_id"])
def save_generated_ids(table):
    for row in table("albums") * 2:
        yield row["album_id"], row["artist_id"], row["title"], row["added_at"]


@model(open_columns=["shard"])
def save_parent_child(table):
    for row in table("artists"):
        yield "artist", str(row["artist_id"]), None, str(row["artist_id"])
    for album_id, row in {row["album_id"]: row for row in table("albums")}.items():
        parent_id = identifier(row["artist_id"])
        routing = (row["meta"] or {}).get("routing")
        if parent_id:
            yield "album", str(album_id), parent_id, (
                parent_id if routing is None else routing
            )


@model()
def reindex_collections(table):
    rows_by_key = defaultdict(list)
    for row, body in documents(table):
        if row["index_name"].startswith("media-") and to_boolean(body.get("in_stock")):
            rows_by_key[row["type_name"], row["doc_id"]].append(row)
    for key, rows in rows_by_key.items():
        yield *key, rows[-1]["index_name"], rows[-1]["doc_json"], len(rows)


@model(free_json="doc")
def export_json_with_metadata(table):
    for row, body in documents(table):
        values = (*document_key(row), row["doc_version"])
        doc = body | {
            "_metadata": dict(zip(("_index", "_type", "_id", "_version"), values))
        }
        yield *values, len(doc), canonicalize_json(doc)


@model()
def stream_search_fields(table):
    for row, body in documents(table):
        is_hit = any(token.startswith("me") for token in tokens(body.get("title")))
        if is_hit and row["index_name"].startswith("media-"):
            field_values = (
                string(body.get(name)) for name in ("title", "state", "platform")
            )
            yield *document_key(row), row["doc_json"], *field_values


@model(open_columns=["flush_id"])
def stream_append_batches(table):
    return [tuple(row.values()) for row in table("log_feed")]


@model()
def stream_json_routed(table):
    for row, event in events(table):
        if string(event.get("service")) and string(event.get("level")):
            yield row["line_id"], "logs-" + event["service"], event["level"], row[
                "payload"
            ]


@model()
def stream_dead_letters(table):
    for row in table("doc_patches"):
        failures = {
            "missing_id": not row["doc_id"],
            "missing_body": not row["patch_json"],
            "bad_json": parse_json_object(row["patch_json"]) is None,
        }
        reason = next(filter(failures.get, failures), None)
        sink = "dead_letters" if reason else "output"
        yield row["seq"], sink, reason, row["doc_id"], row["patch_json"]


@model(free_json="doc")
def merge_json_patches(table):
    def iter_leaf_paths(members, prefix):
        for name, value in members.items():
            if isinstance(value, dict):
                yield from iter_leaf_paths(value, f"{prefix}{name}.")
            else:
                yield prefix + name

    stored = {
        document_key(row): (row["doc_version"], body) for row, body in documents(table)
    }
    for row in table("doc_patches"):
        patch = parse_json_object(row["patch_json"])
        if row["doc_id"] is not None and patch is not None:
            version, body = stored.get(document_key(row), (0, {}))
            stored[document_key(row)] = (version + 1, merge_patch(body, patch))
    for key, (version, body) in stored.items():
        field_values = (
            string(at(body, path)) for path in ("state", "maker.address.city")
        )
        yield *key, version, canonicalize_json(body), sorted(
            iter_leaf_paths(body, "")
        ), *field_values


@model()
def script_upsert_json(table):
    users = {}
    for row, event in events(table):
        user_id = identifier(at(event, "user.id"))
        took = to_double(event.get("took"))
        tags = wrap_to_depth(event.get("tags"), 1, lambda value: isinstance(value, str))
        if user_id in users:
            _, version, first_line, old_tags, old_took = users[user_id]
            tags = sorted({*(old_tags or []), *(tags or [])} - {None})
            took = max({old_took, took} - {None}, default=None)
            users[user_id] = (user_id, version + 1, first_line, tags, took)
        elif user_id:
            users[user_id] = (user_id, 1, row["line_id"], tags, took)
    return users.values()


@model(free_json="doc_json")
def read_as_json(table):
    for row in table("artists"):
        body, doc_id = dict(row), str(row["artist_id"])
        key = {"_index": "radio", "_type": "artists", "_id": doc_id}
        yield doc_id, canonicalize_json(
            {"_metadata": key | {"_version": body.pop("doc_version")}} | body
        )


@model()
def version_internal(table):
    current_versions = {
        row["artist_id"]: row["doc_version"] for row in table("artists")
    }
    for seq, row in {row["seq"]: row for row in table("artist_updates")}.items():
        artist_id = row["artist_id"]
        version = row["doc_version"]
        if artist_id is None or version is None:
            yield seq, artist_id, "invalid", None
        elif artist_id not in current_versions:
            yield seq, artist_id, "missing", None
        elif version == current_versions[artist_id]:
            current_versions[artist_id] += 1
            yield seq, artist_id, "accepted", current_versions[artist_id]
        else:
            yield seq, artist_id, "conflict", current_versions[artist_id]


@model()
def expire_by_ttl(table):
    seconds_per_unit = {
        "ms": Fraction(1, 1000),
        "s": 1,
        "m": 60,
        "h": 3600,
        "d": 86400,
        "w": 7 * 86400,
    }
    for row in table("doc_store"):
        ttl = row["ttl"] or ""
        match = re.fullmatch(
            r"([0-9]+(?:\.[0-9]+)?)(ms|[smhdw])", ttl + "ms" * ttl.isdigit()
        )
        ttl_ms = match and int(Fraction(match[1]) * seconds_per_unit[match[2]] * 1000)
        if ttl_ms is None or ttl_ms > 10**14:
            yield row["doc_no"], None, None, (
                "permanent" if row["ttl"] is None else "invalid"
            )
        elif row["stamped_at"] is None:
            yield row["doc_no"], ttl_ms, None, "permanent"
        else:
            expires_at = row["stamped_at"] + timedelta(milliseconds=ttl_ms)
            status = (
                "expired" if expires_at <= datetime(2025, 1, 15, tzinfo=UTC) else "live"
            )
            yield row["doc_no"], ttl_ms, expires_at, status


@model()
def read_declared_schema(table):
    def extract_strings(value, *names):
        if isinstance(value, dict):
            return {name: string(value.get(name)) for name in names}
        return None

    for row, body in documents(table):
        maker = extract_strings(body.get("maker"), "name")
        yield (
            row["doc_no"],
            string(body.get("title")),
            to_integer(body.get("year")),
            to_double(body.get("price")),
            to_boolean(body.get("in_stock")),
            *extract_strings(body, "state", "edition").values(),
            maker
            and maker
            | {"address": extract_strings(at(body, "maker.address"), "city", "state")},
        )


def describe_value(value):
    text = str(value).lower() if isinstance(value, bool) else string(value)
    return json_kind(value), text, number(value)


@model()
def read_keyed_documents(table):
    for row, body in documents(table):
        for name, value in body.items():
            n_children = len(value) if isinstance(value, (dict, list)) else None
            yield *document_key(row), name, *describe_value(value), n_children


@model(free_json="json_value")
def extract_json_paths(table):
    paths = "state maker.address maker.address.state maker.address.street ratings.stars tags"
    for row, body in documents(table):
        for path in paths.split():
            value = at(body, path)
            json_value = (
                canonicalize_json(value) if isinstance(value, (dict, list)) else None
            )
            yield row["doc_no"], path, *describe_value(value), json_value


@model()
def read_with_metadata(table):
    names = ("_index", "_type", "_id", "_parent", "_routing", "_version")
    for row, body in documents(table):
        values = (
            *document_key(row),
            row["parent_id"],
            row["routing"],
            str(row["doc_version"]),
        )
        metadata = [
            (name, value) for name, value in zip(names, values) if value is not None
        ]
        yield row["doc_no"], string(body.get("title")), metadata


@model()
def infer_mapping(table):
    occurrences_by_field = defaultdict(list)
    for row, body in documents(table):
        for path, value, depth in walk_json(body):
            if field_type := infer_mapping_type(value):
                occurrences_by_field[
                    row["index_name"], row["type_name"], path, field_type
                ].append((depth, row["doc_no"]))
    for field, occurrences in occurrences_by_field.items():
        yield *field, len(occurrences), len({doc_no for _, doc_no in occurrences}), max(
            occurrences
        )[0]


@model()
def mapping_conflicts(table):
    alias_index_pairs = {tuple(row.values()) for row in table("index_aliases")}
    occurrences_by_field = defaultdict(set)
    for row, body in documents(table):
        aliases = [
            alias for alias, index in alias_index_pairs if index == row["index_name"]
        ]
        for path, value, _ in walk_json(body):
            for alias in aliases if (field_type := infer_mapping_type(value)) else []:
                occurrences_by_field[alias, path].add(
                    (field_type, row["index_name"], row["doc_no"])
                )
    for field, occurrences in occurrences_by_field.items():
        field_types, indices, doc_nos = (
            sorted(set(values)) for values in zip(*occurrences)
        )
        if len(field_types) > 1:
            yield *field, field_types, indices, len(doc_nos)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def nearest_paths(requested, known_paths):
    distances = {
        path: min(
            edit_distance(requested, path),
            edit_distance(requested, path.split(".")[-1]),
        )
        for path in known_paths
    }
    min_distance = min([*distances.values(), 2])
    return sorted(path for path in known_paths if distances[path] == min_distance)


@model()
def audit_requested_fields(table):
    builtin_fields = (
        """_uid _id _type _source _all _analyzer _boost _parent _routing _index _size
        _timestamp _ttl""".split()
    )
    paths_by_index = defaultdict(set)
    for row, body in documents(table):
        paths_by_index[row["index_name"]].update(path for path, _, _ in walk_json(body))
    for index, path in {
        (row["index_name"], row["field_path"]) for row in table("field_requests")
    }:
        if path in builtin_fields or path in paths_by_index[index]:
            yield index, path, "builtin" if path in builtin_fields else "found", []
        elif path is not None:
            yield index, path, "missing", nearest_paths(path, paths_by_index[index])


@model(free_json="doc")
def read_field_patterns(table):
    include = ("title", "shipping", "maker.*", "ratings.*", "*.w")
    exclude = ("*.description", "maker.address.building")

    def prune(value, path_parts, leaf_paths):
        path = ".".join(path_parts)
        if any(fnmatchcase(path, pattern) for pattern in exclude):
            return ABSENT
        if isinstance(value, dict):
            children = {
                name: prune(value[name], [*path_parts, name], leaf_paths)
                for name in value
            }
            return {
                name: children[name]
                for name in children
                if children[name] is not ABSENT
            } or ABSENT
        if isinstance(value, list):
            children = [prune(element, path_parts, leaf_paths) for element in value]
            return [element for element in children if element is not ABSENT] or ABSENT
        if not any(fnmatchcase(path, pattern) for pattern in include):
            return ABSENT
        leaf_paths.append(path)
        return value

    for row, body in documents(table):
        leaf_paths = []
        pruned = prune(body, [], leaf_paths)
        yield row["doc_no"], sorted(set(leaf_paths)), len(
            leaf_paths
        ), canonicalize_json(pruned if leaf_paths else {})


@model(free_json="doc")
def rename_fields(table):
    for row, body in documents(table):
        top_level_fields = {
            name: string(body.get(name)) for name in ("@added", "&shelf", "sku")
        }
        added, shelf, sku = top_level_fields.values()
        city = string(at(body, "maker.address.city"))
        yield row["doc_no"], added, shelf, city, sku, canonicalize_json(
            top_level_fields
        )


def matches_at_depth(value, depth, predicate):
    if value is None or depth == 0:
        return value is None or predicate(value)
    return isinstance(value, list) and all(
        matches_at_depth(item, depth - 1, predicate) for item in value
    )


def wrap_to_depth(value, depth, predicate):
    for _ in range(depth + 1):
        if matches_at_depth(value, depth, predicate):
            return value
        value = [value]
    return None


@model()
def read_as_arrays(table):
    def parse_strict_int(value):
        return to_integer(value) if type(value) is int else None

    def parse_rating(value):
        if value is None:
            return None
        return {
            "user": string(value.get("user")),
            "stars": parse_strict_int(value.get("stars")),
        }

    for row, body in documents(table):
        ratings = wrap_to_depth(
            body.get("ratings"), 1, lambda value: isinstance(value, dict)
        )
        yield (
            row["doc_no"],
            wrap_to_depth(body.get("tags"), 1, lambda value: isinstance(value, str)),
            wrap_to_depth(
                body.get("scores"), 2, lambda value: parse_strict_int(value) is not None
            ),
            ratings and list(map(parse_rating, ratings)),
        )


@model(free_json="doc")
def drop_unmapped_fields(table):
    top_level_fields = {
        "id",
        "@timestamp",
        "service",
        "level",
        "message",
        "http",
        "user",
    }
    for row, event in events(table):
        unmapped = []
        objects = [
            ("", event, top_level_fields),
            ("http.", event.get("http"), {"status", "bytes"}),
        ]
        for prefix, members, mapped in [*objects, ("user.", event.get("user"), {"id"})]:
            for name in set(members) - mapped if isinstance(members, dict) else []:
                unmapped.append(prefix + name)
                del members[name]
        yield row["line_id"], sorted(unmapped), canonicalize_json(event)


@model()
def coerce_types(table):
    converters = {
        "http.status": lambda value: to_integer(value, 32),
        "http.bytes": to_integer,
        "took": to_double,
        "cached": to_boolean,
    }

    def is_blank(value):
        return value in (ABSENT, None) or (
            isinstance(value, str) and not value.strip(" \t\r\n")
        )

    for row, event in events(table):
        coerced = {
            path: convert(at(event, path)) for path, convert in converters.items()
        }
        invalid_paths = [
            path
            for path in coerced
            if coerced[path] is None and not is_blank(at(event, path))
        ]
        yield row["line_id"], *coerced.values(), invalid_paths


@model()
def parse_dates(table):
    for row, body in documents(table):
        value = body.get("released")
        if instant(value):
            date_format = "iso" if isinstance(value, str) else "epoch"
        else:
            date_format = "missing" if value in (None, "") else "invalid"
        yield row["doc_no"], date_format, instant(value), identifier(value)


@model()
def encode_documents(table):
    names = ("company_id", "company_name", "audited_at", "logo", "address", "employees")
    for row in table("companies"):
        body = {name: row[name] for name in names}
        if row["audited_at"]:
            since_epoch = row["audited_at"].replace(tzinfo=None) - EPOCH
            body["audited_at"] = since_epoch // timedelta(milliseconds=1)
        if row["logo"] is not None:
            body["logo"] = b64encode(row["logo"]).decode()
        yield row["company_id"], compact(body)


@model()
def reshape_tuples(table):
    def serialize_row(row, encode_struct):
        def reshape(value, *names):
            return value and encode_struct({name: value[name] for name in names})

        raw_employees = row["employees"]
        employees = raw_employees and [
            reshape(employee, "full_name", "salary") for employee in raw_employees
        ]
        address = reshape(row["address"], "city", "postcode", "floors")
        return compact({"address": address, "employees": employees})

    for row in table("companies"):
        positional = serialize_row(row, lambda members: list(members.values()))
        yield row["company_id"], positional, serialize_row(
            row, lambda members: [members]
        )


@model()
def geo_points(table):
    def parse_point(value):
        if value in (None, ""):
            return "missing", None, None, None
        if isinstance(value, str) and "," not in value:
            return "geohash", None, None, value
        if isinstance(value, str) and re.fullmatch(
            f" *{NUMBER_PATTERN} *, *{NUMBER_PATTERN} *", value, re.ASCII
        ):
            return "text", *map(float, value.split(",")), None
        lat_lon = (
            value[1::-1]
            if isinstance(value, list)
            else [at(value, "lat"), at(value, "lon")]
        )
        if list(map(json_kind, lat_lon)) == ["number", "number"]:
            return json_kind(value), *map(number, lat_lon), None
        return "invalid", None, None, None

    for row, body in documents(table):
        if row["type_name"] == "venue":
            yield row["doc_no"], *parse_point(body.get("location"))


@model()
def geo_shapes(table):
    depths = {"point": 1, "circle": 1, "linestring": 2, "multipoint": 2, "envelope": 2}
    depths |= {"polygon": 3, "multilinestring": 3, "multipolygon": 4}

    def parse_coordinates(value, depth):
        if json_kind(value) != ("array" if depth else "number"):
            raise LookupError("wrong depth")
        return (
            [parse_coordinates(element, depth - 1) for element in value]
            if depth
            else float(value)
        )

    for row, body in documents(table):
        area = body.get("area")
        shape_type = string(at(area, "type")) and area["type"].lower()
        details = [None] * 6
        try:
            details[depths[shape_type] - 1] = parse_coordinates(
                at(area, "coordinates"), depths[shape_type]
            )
            details[4] = string(area.get("radius")) if shape_type == "circle" else None
            details[5] = (
                string(area.get("orientation")) if shape_type == "polygon" else None
            )
            status = "ok"
        except LookupError:
            status = "unsupported" if shape_type == "geometrycollection" else "invalid"
        if row["type_name"] == "zone":
            yield row["doc_no"], shape_type, (
                "missing" if area is None else status
            ), *details


@model(open_columns=["file_name"])
def bulk_export_index(table):
    names = ("_index", "_type", "_id", "_parent", "_routing", "_ttl", "_version")
    for row in table("doc_store"):
        values = (
            *document_key(row),
            row["parent_id"],
            row["routing"],
            row["ttl"],
            row["doc_version"],
        )
        metadata = {
            name: value for name, value in zip(names, values) if value is not None
        }
        action = compact({"index": metadata | {"_version_type": "external"}})
        if parse_json_object(row["doc_json"]) is not None:
            yield *document_key(row), action, re.sub("[\r\n]", " ", row["doc_json"])


@model(open_columns=["file_name", "position"])
def bulk_export_upsert(table):
    for row in table("doc_patches"):
        metadata = dict(
            zip(("_index", "_type", "_id"), document_key(row)), _retry_on_conflict=3
        )
        if (
            row["doc_id"] is not None
            and parse_json_object(row["patch_json"]) is not None
        ):
            patch = re.sub("[\r\n]", " ", row["patch_json"])
            body = '{"doc_as_upsert":true,"doc":' + patch + "}"
            yield row["seq"], compact({"update": metadata}), body


def unique_replies(table):
    return {row["reply_id"]: row for row in table("bulk_replies")}.values()


def iter_reply_entries(row):
    items = at(parse_json_object(row["reply_json"]), "items")
    for position, item in enumerate(items if isinstance(items, list) else []):
        if isinstance(item, dict) and [type(value) for value in item.values()] == [
            dict
        ]:
            [(action, result)] = item.items()
            status = (
                to_integer(result["status"], 32)
                if type(result.get("status")) is int
                else None
            )
            yield position, action, result, status


def outcome(result, status, message):
    if result.get("error") is None:
        return "accepted"
    is_retryable = status in (429, 503) or "RejectedExecutionException" in (
        message or ""
    )
    return "retryable" if is_retryable else "fatal"


def error_reason(error):
    causes = at(error, "root_cause")
    root_reason = (
        string(at(causes[0], "reason")) if isinstance(causes, list) and causes else None
    )
    reason = string(at(error, "reason"))
    cause = string(at(error, "caused_by.reason"))
    combined = None if None in (reason, cause) else f"{reason};{cause}"
    return next(
        (
            text
            for text in (string(error), root_reason, combined, reason)
            if text is not None
        ),
        None,
    )


@model()
def bulk_triage(table):
    for row in unique_replies(table):
        for position, action, result, status in iter_reply_entries(row):
            doc_id = string(result.get("_id"))
            reason = error_reason(result.get("error"))
            item_outcome = outcome(result, status, reason)
            yield row[
                "reply_id"
            ], position, action, doc_id, status, reason, item_outcome


@model()
def bulk_retry_outcomes(table):
    attempts_by_key = defaultdict(list)
    for row in sorted(unique_replies(table), key=lambda row: row["attempt"]):
        for _, _, result, status in iter_reply_entries(row):
            key = [string(result.get(name)) for name in ("_index", "_type", "_id")]
            if None not in key:
                item_outcome = outcome(
                    result, status, error_reason(result.get("error"))
                )
                attempts_by_key[row["batch_id"], *key].append(
                    (row["attempt"], item_outcome)
                )
    for key, history in attempts_by_key.items():
        attempt, item_outcome = history[-1]
        is_exhausted = item_outcome == "retryable" and attempt >= 3
        yield *key, len(history), attempt, "exhausted" if is_exhausted else item_outcome


@model()
def write_job_stats(table):
    metrics_by_job = defaultdict(list)
    for row in unique_replies(table):
        reply = parse_json_object(row["reply_json"])
        docs_accepted = sum(
            result.get("error") is None for _, _, result, _ in iter_reply_entries(row)
        )
        if reply is not None and "items" not in reply:
            docs_accepted = row["docs_sent"]
        sent = [1, row["docs_sent"], row["bytes_sent"], row["took_ms"] or 0]
        retried = sent if row["attempt"] > 0 else [0] * 4
        bytes_received = len((row["reply_json"] or "").encode())
        metrics_by_job[row["job_name"]].append(
            [*sent, *retried, bytes_received, docs_accepted]
        )
    for job, metrics in metrics_by_job.items():
        yield job, *map(sum, zip(*metrics))


@model()
def log_error_report(table):
    latest = {identifier(event.get("id")): (row, event) for row, event in events(table)}
    counts = Counter()
    hits_by_group = defaultdict(dict)
    for row, event in (latest[doc_id] for doc_id in latest if doc_id):
        group = row["host_name"], row["received_at"].date()
        counts[group] += 1
        is_error = "error" in tokens(event.get("level"))
        if is_error and {"timeout", "refused"} & set(tokens(event.get("message"))):
            hits_by_group[group][row["line_id"]] = event
    for group, n_events in counts.items():
        hits = hits_by_group[group]
        services = sorted(
            {string(event.get("service")) for event in hits.values()} - {None}
        )
        last_message = hits[max(hits)]["message"] if hits else None
        yield *group, n_events, len(hits), services, last_message


@model()
def read_kept_mapping(table):
    def is_blank(value):
        return value is None or (isinstance(value, str) and not value.strip(" \t\r\n"))

    for row, event in events(table):
        http = event.get("http")
        http_fields = http if isinstance(http, dict) else {}
        fields = [
            (event.get("@timestamp"), instant),
            (event.get("service"), string),
            (http_fields.get("status"), lambda value: to_integer(value, 32)),
            (http_fields.get("bytes"), to_integer),
            (event.get("took"), to_double),
        ]
        if not (is_blank(http) or http is http_fields):
            continue
        if all(
            is_blank(value) or convert(value) is not None for value, convert in fields
        ):
            coerced = [
                None if is_blank(value) else convert(value) for value, convert in fields
            ]
            timestamp, service, status, size, took = coerced
            http = {"status": status, "bytes": size} if http is http_fields else None
            yield row["line_id"], timestamp, service, http, took


@model(free_json="doc")
def read_typed_and_json(table):
    bodies = {}
    for row in table("albums"):
        typed_fields = {
            "title": row["title"],
            "year": row["release_year"],
            "price": row["price"],
        }
        bodies["shop", str(row["album_id"])] = typed_fields | {
            "category": row["category"]
        }
    for row in table("doc_store"):
        if row["type_name"] == "music":
            bodies["imported", str(row["doc_no"])] = (
                parse_json_object(row["doc_json"]) or {}
            )
    for key, body in bodies.items():
        year = to_integer(body.get("year"))
        price = to_double(body.get("price"))
        title, *other_fields = (
            string(body.get(name)) for name in ("title", "category", "state")
        )
        if year is not None and year >= 1990:
            yield *key, title, year, price, *other_fields, canonicalize_json(
                body
            ), sorted(body)


@model()
def search_stored_json(table):
    aliases = table("index_aliases")
    catalog_indices = {
        row["index_name"] for row in aliases if row["alias_name"] == "catalog"
    }
    parsed = [
        (document_key(row), parse_json_object(row["doc_json"]))
        for row in table("doc_store")
    ]
    for key, body in {key: body for key, body in parsed if body is not None}.items():
        terms = tokens(body.get("title")) + tokens(body.get("description"))
        state = string(body.get("state"))
        price = to_double(body.get("price"))
        released = instant(body.get("released"))
        matches_prefix = any(term.startswith("me") for term in terms)
        if key[0] in catalog_indices and matches_prefix and (price or 0) >= 10:
            hit = (
                *key,
                string(body.get("title")),
                state,
                price,
                released and released.date(),
            )
            modes = {"search": "used" in tokens(state), "both": state == "Used"}
            yield from ((mode, *hit) for mode in modes if modes[mode])


@model()
def save_with_figures(table):
    stored_ids, rows = set(), table("log_feed")
    initial_rows = [row for row in rows if row["received_at"].year < 2025]
    for name, batch in (("initial", initial_rows), ("catch_up", rows)):
        accepted, rejected, n_conflicts = [], [], 0
        for row in batch:
            doc_id = identifier(at(parse_json_object(row["payload"]), "id"))
            n_conflicts += doc_id in stored_ids
            is_new = doc_id and doc_id not in stored_ids
            (accepted if is_new else rejected).append(
                len((row["payload"] or "").encode())
            )
            stored_ids |= {doc_id} if is_new else set()
        sizes = (accepted + rejected, accepted, rejected)
        yield name, *map(len, sizes), n_conflicts, *map(sum, sizes), len(stored_ids)


@model()
def update_versioned(table):
    updates_by_artist = defaultdict(dict)
    for update in table("artist_updates"):
        if update["doc_version"] is not None:
            updates_by_artist[update["artist_id"]][update["seq"]] = update
    for artist in table("artists"):
        accepted = []
        updates = updates_by_artist[artist["artist_id"]]
        for seq, update in updates.items():
            if update["doc_version"] == artist["doc_version"]:
                changes = {
                    name: update[name] for name in ("artist_name", "links", "tags")
                }
                artist = merge_patch(
                    artist, changes | {"doc_version": update["doc_version"] + 1}
                )
                accepted.append(seq)
        yield (
            *(artist[name] for name in ("artist_id", "artist_name", "genre")),
            *((artist["links"] or {}).get(name) for name in ("url", "picture", "feed")),
            *(artist[name] for name in ("tags", "plays", "doc_version")),
            max(accepted, default=None),
            len(accepted),
            len(updates) - len(accepted),
        )


def relayed_errors(table):
    stored = {}
    for row, event in events(table):
        service = string(event.get("service"))
        doc_id = identifier(event.get("id"))
        if service and doc_id:
            stored[f"logs-{service}", doc_id] = row, tokens(event.get("level"))
    for key, (row, level_tokens) in stored.items():
        if "error" in level_tokens:
            yield *key, row["line_id"], row["payload"]
