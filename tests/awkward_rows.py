"""Edge-case rows for the sample tables. All data, including malformed text, is synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 12, 30, 12, tzinfo=UTC)
NEW_YEAR = datetime(2024, 1, 1, 0, 30, tzinfo=UTC)

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " \t",
    "[]",
    "7",
    '{"id":"a"} trailing',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}}',
    '{"id":"a"}]',
    '{"id":"a","id":"b"}',
    '{"id":NaN}',
    '{"id":01}',
    "{'id':'a'}",
    '{"id":"a",}',
    '{"id":"raw\ttab"}',
]
DATE_TEXTS = [
    "2024-02-29",
    "2023-02-29",
    "2024-12-30T23:59:59.999999999-18:00",
    "2024-12-30T23:59:59.9999999999Z",
    "2024-12-30T10:00:00+18:01",
    "2024-03-10T02:30:00",
    "2024-12-30T24:00:00Z",
    "2024-12-30T10:00:60Z",
    "2024-12-30 10:00:00",
    "2024-12-30Z",
    "2024-12-30\n",
    "1969-12-31T23:59:59.9995Z",
    "1582-10-10",
    "0001-01-01",
    "0001-01-01T00:00:00+00:01",
    "0000-12-31",
    "9999-12-31T23:59:59.999Z",
    "9999-12-31T23:59:59-00:01",
]
JSON_VALUES = [
    *"""null true false 0 7 -1 7.0 -1.9 1e3 2.5E-3 2147483648 9223372036854775807
    9223372036854775808 100000000000000000000.0 253402300800000 -62135596800000
    0.1234567890123456789012345 [] {} [null] [[]] [1,2] [[1],null] [[1],2] [[[1]]] [1,"2"]
    ["a",null] [{"user":"u","stars":4.0},null] {"user":7,"stars":5,"description":"d"}""".split(),
    "1" + "0" * 40,
    *map(
        json.dumps,
        ["", " ", "\u2003", "7", "+7", " 7", "007", "1.5e3", ".5", "TRUE", "null"],
    ),
    *map(
        json.dumps,
        ["Merry\u2028Error: timeout", 'ERROR/"x"', "x" * 300, "\U00020bb7me"],
    ),
    *map(json.dumps, DATE_TEXTS),
]
JSON_STRUCTURES = [
    ' {\r\n "title" : "Me\\u0061dow" , "_metadata" : {"a": 1.50}, "sku": "a", "SKU": "b"}\n',
    "{ }",
    '{"_metadata":null}',
    '{"":{"":1},"it\'s":{"w":[1,{"w":null}]},"maker.name":"dotted","maker":{"name":[]}}',
    '{"maker":' * 40 + '{"w":1}' + "}" * 40,
    '{"z.b":1,"z":{"b":"text"},"ratings":[{"description":"gone"},{"stars":[[],[1]]}]}',
]
GEO_POINTS = [
    '{"lat":1,"lon":"2"}',
    '{"lat":1e1,"lon":-2,"alt":3}',
    '[1,2,"x"]',
    '" 1.5 ,-2e1 "',
    '"1,2,3"',
    '"+1,2"',
]
GEO_SHAPES = [
    '{"type":"POINT","coordinates":[],"radius":"1m"}',
    '{"type":"circle","coordinates":[1,2],"radius":5}',
    '{"type":"polygon","coordinates":[[],[[]]],"orientation":"cw"}',
    '{"type":"polygon","coordinates":[[[1,null]]]}',
    '{"type":"linestring","coordinates":[["1",2]]}',
    '{"type":"envelope","coordinates":[1,2]}',
    '{"type":"point"}',
    '{"type":"GeometryCollection"}',
]
BULK_ITEM_RESULTS = [
    '"status":429',
    '"status":"429","error":"busy"',
    '"status":429.0,"error":{}',
    '"status":99999999999,"error":7',
    '"error":"RejectedExecutionException[full]"',
    '"error":{"reason":"RejectedExecutionException"}',
    '"error":{"root_cause":[],"reason":"own","caused_by":{"reason":"cause"}}',
    '"error":{"root_cause":[{"reason":7}],"reason":"own"}',
    '"error":{"caused_by":{"reason":"cause"}}',
    '"status":503,"error":{"root_cause":[{"reason":"root"}],"reason":"own"}',
]
TEXTS = [
    "",
    "\u00a0",
    "\u2003\x1c",
    "_",
    "\U00020bb7harbor qza",
    "😀Harbor\\\r\nQZA",
    "CAFE\u0301",
]
CONTROL_TEXT = '\x00\x1f"\\/\b\f\x7f\u2028é😀 '


def write_tables_with_edge_cases(sample_dir, output_dir):
    """Copy the sample tables and append edge-case rows with keys above the sample's range."""
    rows_by_table = _edge_case_rows()
    for path in sample_dir.glob("*.parquet"):
        table = pq.read_table(path)
        key = table.column_names[0]
        rows = [
            {key: 9 * 10**9 + i, **row}
            for i, row in enumerate(rows_by_table.get(path.stem, []))
        ]
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / path.name)


def _json_members(names, value):
    return ",".join(f'"{name}":{value}' for name in names.split())


def _edge_case_rows():
    return {
        "log_feed": [
            {"received_at": NEW_YEAR, "host_name": "", "payload": text}
            for text in _payloads()
        ],
        "doc_store": _documents(),
        "doc_patches": _patches(),
        "artist_lines": [{"raw_line": line} for line in _lines()],
        "bulk_replies": _replies(),
        "artists": [{"doc_version": 0, "artist_name": f"Me {text}"} for text in TEXTS],
        "artist_updates": [
            {"artist_id": -1, "doc_version": version, "tags": [None]}
            for version in (-5, -5, -7)
        ],
        "albums": [
            {
                "artist_id": -1,
                "media_type": name,
                "release_year": -5,
                "meta": {"id": ""},
            }
            for name in ("__HIVE_DEFAULT_PARTITION__", "..", "~@*{a,b}%41 +", "é" * 200)
        ],
        "trips": [
            dict.fromkeys(("reason", "airport", "notes", "trip_tag"), text)
            | {"stops": [text, None], "participants": 12, "trip_date": NEW_YEAR}
            for text in TEXTS
        ]
        + [{"participants": -12}],
        "companies": [
            {
                "company_name": CONTROL_TEXT,
                "short_code": "\x00\t a b\u00a0\x1f",
                "founded": date(1, 1, 1),
                "audited_at": datetime(1969, 12, 31, 23, 59, 59, 999, tzinfo=UTC),
                "revenue": Decimal("-0.05"),
                "logo": bytes(range(256)),
                "address": {"city": CONTROL_TEXT, "postcode": "😀"},
                "employees": [None, {}, {"full_name": CONTROL_TEXT, "salary": -1}],
            },
            {},
        ],
        "events": [
            {"event_type": "", "ts": datetime(2024, 1, 1)},
            {"event_type": "click"},
        ]
        + [{"event_type": " A/b", "ts": datetime(2024, 12, 30, 1)}],
        "lineitem": [
            {"l_orderkey": 1, "l_quantity": quantity}
            for quantity in (float("nan"), None, 1.0)
        ],
        "documents": [{"text": "THE end", "n_chars": 200}, {"n_chars": 500}],
    }


def _payloads():
    payloads = [*NON_OBJECT_PAYLOADS, *JSON_STRUCTURES]
    for i, value in enumerate(JSON_VALUES):
        http = "{" + _json_members("status bytes other", value) + "}"
        members = _json_members("@timestamp took cached level message user", value)
        payloads.append(f'{{"id":"v{i}","service":"s","http":{http},{members}}}')
        members = _json_members("id service http", value)
        payloads.append(
            f'{{"@timestamp":0,"level":"error","message":"Refused!",{members}}}'
        )
    return payloads


def _documents():
    fields = "title year price in_stock state released tags scores ratings sku @added"
    bodies = [("book", text) for text in [*NON_OBJECT_PAYLOADS, *JSON_STRUCTURES]]
    for value in JSON_VALUES:
        maker = f'{{"name":{value},"address":{{"city":{value},"state":{value}}}}}'
        bodies.append(("book", f'{{{_json_members(fields, value)},"maker":{maker}}}'))
        bodies.append(("", f'{{"in_stock":true,"maker":{value}}}'))
    bodies += [
        ("venue", f'{{"location":{value}}}') for value in JSON_VALUES + GEO_POINTS
    ]
    bodies += [("zone", f'{{"area":{value}}}') for value in JSON_VALUES + GEO_SHAPES]
    return [
        {
            "index_name": "media-2024",
            "type_name": type_name,
            "doc_id": f"awkward\n{i}",
            "shard": 0,
        }
        | {
            "doc_version": 1,
            "doc_json": text,
            "routing": "",
            "stamped_at": NOON,
            "ttl": _ttl(i),
        }
        for i, (type_name, text) in enumerate(bodies)
    ]


def _ttl(row_index):
    ttl_values = [
        *"1.5 1.5ms .5s 1.s 100000000000000 100000000000001 165343.9w 165344w 0.0019s".split(),
        "0" * 40 + "1h",
        "9" * 40,
        "0." + "3" * 50 + "4m",
        "0." + "3" * 50 + "m",
        "15.5d",
        "1d\n",
    ]
    return ttl_values[row_index % len(ttl_values)]


def _patches():
    target = {"index_name": "media-2024", "type_name": "book"}
    patches = [
        *NON_OBJECT_PAYLOADS,
        *JSON_STRUCTURES,
        *(f'{{"maker":{{"address":{value}}}}}' for value in JSON_VALUES),
    ]
    return [
        target | {"doc_id": doc_id, "patch_json": patch}
        for i, patch in enumerate(reversed(patches))
        for doc_id in (f"awkward\n{i}", "")
    ]


def _lines():
    ids = [
        "+7",
        "007",
        "-0",
        " 7",
        "7 ",
        "٧",
        "9223372036854775808",
        "-9223372036854775808",
    ]
    return [
        *(f"{artist_id}\t \t\t\t" for artist_id in ids),
        *(f"{100 + i}\tname\t\t\t{text}" for i, text in enumerate(DATE_TEXTS)),
        "1\t\t\t\t\t,+1,x,,\t3:a:b,+3:later,1,x:lost,,2:,1:later\tmore",
        "2\t\t\t\t\t,\t:",
    ]


def _replies():
    key = '"_index":"i","_type":"t"'
    items = [
        f'{{"index":{{{key},"_id":"{i}",{result}}}}}'
        for i, result in enumerate(BULK_ITEM_RESULTS)
    ]
    malformed_items = [
        "null",
        "[]",
        "{}",
        '{"a":1}',
        '{"a":{},"b":{}}',
        '{"a":{"_id":7}}',
    ]
    replies = [
        f'{{"items":[{",".join(malformed_items + items)}]}}',
        '{"items":null}',
        '{"items":{}}',
        "{}",
    ]
    request = {
        "batch_id": 1,
        "attempt": 3,
        "sent_at": NOON,
        "docs_sent": 5,
        "bytes_sent": 9,
    }
    return [request | {"reply_json": reply} for reply in replies + NON_OBJECT_PAYLOADS]
