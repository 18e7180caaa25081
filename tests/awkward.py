"""A small test database of edge cases. All data is synthetic, including the corrupted text and the password."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INSTANT = pa.timestamp("us", tz="UTC")
MONEY = pa.decimal128(18, 2)
ADDRESS = pa.struct(
    [(name, TEXT) for name in ("street", "city", "postcode", "country")]
)
CONTACT = pa.struct([("kind", TEXT), ("handle", TEXT), ("verified", pa.bool_())])

TEXTS = [
    None,
    "",
    " ",
    "null",
    "a",
    "A",
    "a ",
    'q"\\,\n\r\t\b\f\x00\x1f\x7f',
    "é",
    "e\u0301",
    "📦\u2028",
    '"x":1.0',
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 3, 10, 2, 30, 0, 120000, UTC),
    datetime(2024, 3, 10, 2, 30, 0, 120999, UTC),
    datetime(2024, 6, 30, 23, 59, 59, 999999, UTC),
    datetime(2024, 11, 3, 8, 30, tzinfo=UTC),
    datetime(2024, 11, 3, 9, 30, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
]
DOUBLES = [
    None,
    0.0,
    -0.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    1e7,
    2.5e-4,
    0.1 + 0.2,
    2e23,
    2.0**-44,
    -8.5e16,
]
MAX_DECIMAL = Decimal("99999999999999999999.999999999999999999")
DECIMALS = [
    None,
    Decimal(0),
    Decimal("1.5E-16"),
    Decimal("-0.25"),
    MAX_DECIMAL,
    MAX_DECIMAL.copy_negate(),
]

BODIES = [
    *(
        None,
        "",
        " \t\r\n",
        "\u00a0",
        "\f",
        "null",
        "12",
        '"text"',
        "true",
        '[{"pid": 1}]',
        '[{"a": 1, "a": 2}]',
    ),
    *(
        "plain text",
        "{",
        '{"pid": 1',
        '{"pid": 1} tail',
        '{"pid": 1}{"pid": 2}',
        '{"pid": 1},{"pid": 2}',
        "1,2",
        "1 2",
    ),
    *(
        '{"pid": 1}] tail',
        '{"pid": 1},5]',
        '1,"b":2',
        "[1]]",
        "{'pid': 1}",
        "['a']",
        '{"pid": NaN}',
        "NaN",
        "[1,]",
    ),
    *(
        '{"pid": 01}',
        '{"pid": 1,}',
        '\ufeff{"pid": 1}',
        '{"note": "raw\ttab"}',
        "{pid: 1}",
        '{"pid": 1} // remark',
    ),
    *("{}", " { \n } ", '\r\n {\n  "hostname" : "padded" ,\r\n  "pid" : 7\n}\t'),
    '{"hostname": "a", "Hostname": "other", "PID": 5, "Doc_id": 1,'
    ' "cmdLine": {"Net": {"port": 1}, "net": {"Port": 2}}}',
    '{"hostname": "A", "pid": 9007199254740993, "uptimeSec": 12345678.5, "cleanStop": 1, "tags": "one", "spare": null}',
    '{"hostname": "a ", "pid": "0042", "uptimeSec": 2.0, "cleanStop": 0, "tags": ["x", null, 3, "x", ["y"], ""]}',
    '{"hostname": 17, "pid": "1234567890123456789", "uptimeSec": 2, "cleanStop": 2, "tags": [], "agent.rev": "r1"}',
    '{"host\\u006eame": "escaped \\u00e9\\n", "pid": -5, "cleanStop": "true", "tags": {"a": 1},'
    ' "agent": {"rev": "no"}}',
    '{"pid": "12\\n", "cleanStop": 1.0, "uptimeSec": 0.0001, "tags": "", "startTime": "2024-02-30T00:00:00.000Z"}',
    '{"pid": "４２", "cleanStop": false, "startTime": "2024-03-10T02:30:00.120Z", "warnings": []}',
    '{"startTime": "2024-03-10t02:30:00.120z", "warnings": "[1, 2]", "buildinfo": {"version": 11}}',
    '{"startTime": "2024-03-10T02:30:00.12Z", "warnings": [{"code": 1}, {"Code": 2}, null], "buildinfo": "old"}',
    '{"startTime": {"$date": "2024-11-03T09:30:00.000Z", "more": 1}, "buildinfo": {"version": "11"}}',
    '{"startTime": {"$date": 5}, "cmdLine": {"net": {"port": "7400", "tls": true}, "storage": {"cacheGb": 2.0}}}',
    '{"startTime": 0, "cmdLine": {"net": {"port": 7400, "tls": "no"}, "storage": "none"}}',
    '{"startTime": 253402300799999, "cmdLine": {"net": null, "storage": {"engine": "btree", "cacheGb": 2}}}',
    '{"startTime": 253402300800000,'
    ' "labels": {"a.b": "x", "a`b": "y", "q\\"uote": "z", "": "e", "Team": "1", "team": "2"}}',
    '{"startTime": -1, "deep": [[[{"a": [{"b": [1, 2.5]}, {"b": null}]}]]], "": 1, "a`b": 1e3, "a/b": true}',
    '{"startTime": 1.7e12, "mixed": {"inner": 1}, "a": "text", "onlyNulls": [null]}',
    '{"mixed": [1], "rackLoad": 1, "_document": "taken", "field_name": "taken"}',
]

FEED_VALUES = {
    "boolean_datum": ["true", "false", " true", "TRUE", "1", "yes"],
    "date_datum": [
        "2024-02-29",
        "2023-02-29",
        "2024-2-3",
        "0001-01-01",
        "1582-10-10",
        "+12024-01-01",
        "2024-01-01x",
    ],
    "decimal_datum": [
        *(
            "+7.25",
            "1.5e3",
            "-0",
            ".5",
            "5.",
            "1,204.50",
            "1e20",
            "0e999",
            "1e-999999999",
            "1e999999999999",
            "５",
        ),
        *(
            "0.0000000000000000005",
            "-0.0000000000000000005",
            "0.00000000000000000049",
            "0" * 50 + "1",
        ),
        *(
            "99999999999999999999.9999999999999999994",
            "99999999999999999999.9999999999999999995",
        ),
    ],
    "double_datum": [
        *("2.5E-3", "-0", "1e-999", "1e999", "NaN", "Infinity"),
        *("4.5d", "0x1p3", "1e", "1.7976931348623157e308"),
    ],
    "integer_datum": [
        "+8",
        "-2147483648",
        "2147483648",
        "007",
        "12.0",
        "1 000",
        "４２",
        "5\u0085",
        "-",
    ],
    "long_datum": [
        "9223372036854775807",
        "-9223372036854775808",
        "9223372036854775808",
        "4e9",
        "0x1F",
        "1L",
    ],
    "string_datum": [
        "NULL",
        " kept inside ",
        "\u00a0",
        "line\nbreak",
        "n/a",
        "\x0bvertical",
    ],
    "time_datum": [
        "00:00:00",
        "23:59:59",
        "24:00:00",
        "23:59:60",
        "7:05:00",
        "13:10:35.250",
        "17:10",
    ],
    "timestamp_datum": [
        *(
            "2024-03-10T02:30:00.120Z",
            "2024-12-31T23:59:59.999-08:00",
            "2024-01-01T00:00:00.000+05:45",
        ),
        *(
            "2024-01-01T24:00:00.000Z",
            "2024-01-01T00:00:00.00Z",
            "2024-01-01t00:00:00.000z",
            "2024-01-01T00:00:00.000",
        ),
        *(
            "2024-02-30T00:00:00.000Z",
            "2024-01-01T00:00:00.000+0200",
            "2024-01-01T00:00:00.000+02:60",
        ),
    ],
}

EDGE_CASE_METADATA = {
    **{
        "flag": False,
        "text": "",
        "whole": -(2**63),
        "fraction": 2.0,
        "large": 1e20,
        "texts": ["a", "a"],
    },
    **{
        "none": None,
        "object": {"a": 1},
        "empty": [],
        "nested": [[1]],
        "mixed": [1, 2.5],
        "holed": ["a", None],
    },
    **{"half_true": [True, 1], "private": "yes", "securityLevel": 7.0},
}

JOB_TEXTS = [
    *(
        None,
        "",
        "[]",
        '{"stages": {}}',
        '{"stages": null}',
        '{"stages": []}',
        '{"stages": []} x',
        '{"stages": [NaN]}',
    ),
    '{"stages": [null, "Load", {"name": "untyped"}, {"type": ["Load"], "name": 3}, {"type": "load", "name": ""}]}',
    '{"stages": [{"type": "Extract"}, {"type": "Load", "name": null, "inputView": null, "retries": null}]}',
    '{"stages": [{"type": "Load", "name": "a", "name": 1, "inputView": 2, "inputView": "v", "saveMode": ["Append"]}]}',
    '{"stages": [{"type": "Load", "name": "b", "inputView": "v", "persist": 3, "outputView": "w", "Name": "c"}]}',
    '{"stages": [{"type": "Extract", "name": "c", "outputView": "v", "numPartitions": true, "persist": 1}]}',
    '{"stages": [{"type": "Extract", "name": "d", "outputView": "v", "numPartitions": 8.0,'
    ' "partitionBy": ["a", null]}]}',
    '{"stages": [{"type": "Extract", "name": "e", "outputView": "v", "numPartitions": -1, "environments": 4, "id": 5,'
    ' "inputURI": "x", "options": {"password": "made-up"}}]}',
]


def write_edge_case_database(output_dir):
    rng = random.Random(7)
    records = _make_records(rng)
    tables = {
        "startup_docs": _make_reports(rng),
        "customer_docs": _make_customers(rng),
        "customer_updates": _make_updates(rng),
        "typed_rows": records,
        "altered_rows": _make_drifted_copy(rng, records),
        "text_rows": _make_feed(rng),
        "schema_files": _make_schema_files(),
        "schema_fields": _make_schema_fields(),
        "job_configs": pa.table(
            {"job_id": range(len(JOB_TEXTS)), "config_text": JOB_TEXTS}
        ),
        "orders": _make_orders(rng),
        "lineitem": _make_order_lines(rng),
        "customer": _make_accounts(rng),
        "customer_deletions": _make_deletions(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_random_table(rng, key, num_rows, **columns):
    """Build a table with a unique key, sampling every other column from its candidate values."""
    arrays = {
        name: pa.array(rng.choices(candidates, k=num_rows), data_type)
        for name, (data_type, candidates) in columns.items()
    }
    return pa.table({key: pa.array(range(num_rows), LONG), **arrays})


def _add_duplicates(rng, table):
    """Duplicate some rows and shuffle the table, adding skew so that one row makes up about a third of it."""
    indices = list(range(table.num_rows))
    indices += rng.choices(indices, k=len(indices) // 10) + [3] * (len(indices) // 2)
    rng.shuffle(indices)
    return table.take(indices)


def _make_reports(rng):
    bodies = BODIES * 3
    stored_at = [
        *TIMESTAMPS[2:],
        datetime(2024, 5, 1, tzinfo=UTC),
        datetime(2024, 9, 1, tzinfo=UTC),
    ]
    customer_ids = [None, 1, 1, 2, 999]
    reports = _make_random_table(
        rng,
        "doc_id",
        len(bodies),
        customer_id=(LONG, customer_ids),
        stored_at=(INSTANT, stored_at),
    )
    return reports.append_column("body", pa.array(bodies, TEXT))


def _customer_columns():
    addresses = [
        None,
        {},
        {"street": "1 Main St", "city": ""},
        {"city": "Åre", "country": "SE"},
    ]
    return {
        "full_name": (TEXT, TEXTS),
        "email": (TEXT, TEXTS),
        "segment": (TEXT, [None, "", "retail", "Retail", "retail "]),
        "balance": (
            MONEY,
            [None, Decimal("0.00"), Decimal("-0.01"), Decimal("9999999999999999.99")],
        ),
        "address": (ADDRESS, addresses),
    }


def _make_customers(rng):
    phone = {"kind": "phone", "handle": "\n", "verified": False}
    return _make_random_table(
        rng,
        "customer_id",
        40,
        **_customer_columns(),
        tags=(pa.list_(TEXT), [None, [], [None], ["b", "a", "b"]]),
        contacts=(pa.list_(CONTACT), [None, [], [None], [{}], [phone, None, phone]]),
        updated_at=(INSTANT, TIMESTAMPS),
    )


def _make_updates(rng):
    updates = _make_random_table(
        rng,
        "update_id",
        120,
        customer_id=(LONG, [None, None, *range(20, 60), *[25] * 20]),
        **_customer_columns(),
        tier=(TEXT, [None, None, "", "gold"]),
        updated_at=(INSTANT, TIMESTAMPS[:5]),
        arrived_at=(INSTANT, TIMESTAMPS[1:]),
    )
    return _add_duplicates(rng, updates)


def _make_deletions(rng):
    deletions = _make_random_table(
        rng,
        "deletion_id",
        40,
        customer_id=(LONG, [None, None, *range(15, 65), *[25] * 5]),
        deleted_at=(INSTANT, TIMESTAMPS[1:6]),
        arrived_at=(INSTANT, TIMESTAMPS[1:]),
    )
    return _add_duplicates(rng, deletions)


def _make_records(rng):
    dates = [
        None,
        date(1970, 1, 1),
        *(date(2024, 3, day) for day in (1, 2, 31)),
        date(2024, 4, 1),
    ]
    records = _make_random_table(
        rng,
        "record_id",
        600,
        customer_id=(LONG, [*[None] * 20, *[1] * 30, *range(2, 30), 999]),
        boolean_datum=(pa.bool_(), [True, False]),
        date_datum=(pa.date32(), dates),
        decimal_datum=(pa.decimal128(38, 18), DECIMALS),
        double_datum=(pa.float64(), DOUBLES),
        integer_datum=(pa.int32(), [None, 0, 2**31 - 1, -(2**31)]),
        long_datum=(LONG, [None, 2**53 + 1, 2**63 - 1, -(2**63)]),
        string_datum=(TEXT, TEXTS),
        time_datum=(TEXT, [None, "00:00:00", "23:59:59"]),
        timestamp_datum=(INSTANT, TIMESTAMPS),
        null_datum=(TEXT, [None] * 300 + ["filled after all"]),
    )
    return _add_duplicates(rng, records)


def _make_drifted_copy(rng, records):
    """Copy the records, dropping, adding or minimally changing rows on selected dates only."""
    changes = [
        {"double_datum": 0.0},
        {"double_datum": -0.0},
        {"string_datum": "a", "time_datum": None},
        {"timestamp_datum": TIMESTAMPS[3]},
        {"customer_id": None, "long_datum": 2**53},
        {"date_datum": date(2099, 12, 31)},
    ]
    rows = []
    for row in records.to_pylist():
        if timestamp := row["timestamp_datum"]:
            row["timestamp_datum"] = timestamp.replace(
                microsecond=timestamp.microsecond // 1000 * 1000
            )
        variants = [[row], [row, row]]
        if row["date_datum"] in (None, date(2024, 3, 1), date(2024, 3, 2)):
            new_row = {**row, "record_id": row["record_id"] + 1000}
            variants += [
                [],
                [new_row],
                [row | rng.choice(changes)],
                [row, row | rng.choice(changes)],
            ]
        rows += rng.choice(variants)
    column_names = ["record_id", *reversed(records.column_names[1:-1])]
    column_types = [
        LONG if name == "integer_datum" else records.schema.field(name).type
        for name in column_names
    ]
    return pa.Table.from_pylist(rows, pa.schema(zip(column_names, column_types)))


def _make_feed(rng):
    """Build otherwise valid rows for each column value, plain and padded, plus rows with multiple invalid values."""
    valid_row = {name: values[0] for name, values in FEED_VALUES.items()}
    rows = [
        {**valid_row, name: text}
        for name, values in FEED_VALUES.items()
        for value in [*values, "", "null"]
        for text in (value, f"\t {value}\r\n", f"{value}\u00a0", None)
    ]
    rows += [
        {name: rng.choice(values) for name, values in FEED_VALUES.items()}
        for _ in range(30)
    ]
    numbered_rows = [
        {"line_id": n, "source_file": rng.choice(["", "a", "A"]), **row}
        for n, row in enumerate(rows)
    ]
    return _add_duplicates(rng, pa.Table.from_pylist(numbered_rows))


def _make_schema_files():
    def field(name, field_type="string", **extra):
        return {"id": "same", "name": name, "type": field_type, **extra}

    files = {
        "typed_rows": [
            field(
                "long_datum",
                "time",
                nullable=False,
                metadata={"private": True, "securityLevel": 2**40},
            ),
            field("Record_id", "long", metadata={"private": True, "securityLevel": 1}),
            field(
                "double_datum",
                "decimal",
                precision=38,
                scale=38,
                nullable="false",
                metadata=EDGE_CASE_METADATA,
            ),
            field("date_datum", "date", metadata={"private": 1, "securityLevel": True}),
            field("with.dot", "timestamp", metadata=[1]),
        ],
        "text_rows": [
            field("line_id", "long", metadata={"private": True, "securityLevel": 9})
        ],
        "customer_docs": [
            field("address", metadata=EDGE_CASE_METADATA),
            field("EMAIL", metadata={"a": 1}),
        ],
        "no_fields": [],
        "twins": [field("a"), field("A"), field("")],
        "repeated": [field("a"), field("a")],
        "not_objects": [field("a"), "b"],
        "nameless": [field(5)],
        "capital": [field("a", "String")],
        "listed_type": [field("a", ["string"])],
        "no_scale": [field("a", "decimal", precision=5)],
        "pointed": [field("a", "decimal", precision=5.0, scale=0)],
        "true_precision": [field("a", "decimal", precision=True, scale=0)],
        "too_fine": [field("a", "decimal", precision=5, scale=6)],
        "too_wide": [field("a", "decimal", precision=39, scale=0)],
        "object": field("a"),
    }
    texts = {name: json.dumps(content) for name, content in files.items()}
    texts |= {"absent": None, "blank": "", "cut": '[{"name": "a"', "tail": "[] x"}
    return pa.table(
        {
            "uri": [f"schemas/{name}.json" for name in texts],
            "file_text": list(texts.values()),
        }
    )


def _make_schema_fields():
    def security_metadata(level, private=True):
        return json.dumps({"private": private, "securityLevel": level})

    fields = [
        ("text_rows", "date_datum", "date", security_metadata(3)),
        ("text_rows", "time_datum", "time", "[1]"),
        ("text_rows", "long_datum", "long", '{"private": true'),
        ("Text_rows", "source_file", "nonsense", security_metadata(1)),
        ("customer_docs", "customer_id", "long", security_metadata(9)),
        ("customer_docs", "full_name", "string", security_metadata(6)),
        ("customer_docs", "email", "string", security_metadata(5)),
        ("customer_docs", "segment", "string", security_metadata(9, private="true")),
        ("customer_docs", "balance", "double", security_metadata(9.0)),
        ("customer_docs", "updated_at", "timestamp", security_metadata(2**40)),
        ("customer_docs", "contacts", "string", security_metadata(7)),
        ("startup_docs", "pid", "long", None),
        ("startup_docs", "pid", "string", None),
        ("startup_docs", "hostname", None, None),
        ("startup_docs", "hostname", "string", None),
        ("startup_docs", None, "string", None),
        ("startup_docs", "uptimeSec", "integer", None),
        ("startup_docs", "rackLoad", "decimal", None),
        ("startup_docs", "cleanStop", "Boolean", None),
        ("startup_docs", "startTime", "timestamp", None),
        ("startup_docs", "neverSent", "boolean", None),
    ]
    column_names = ("schema_name", "field_name", "field_type", "metadata_json")
    rows = [
        {"field_no": index, **dict(zip(column_names, field))}
        for index, field in enumerate(fields)
    ]
    arrow_fields = [
        ("field_no", LONG),
        *((name, TEXT) for name in column_names),
        ("is_nullable", pa.bool_()),
    ]
    arrow_fields += [("num_precision", pa.int32()), ("num_scale", pa.int32())]
    return pa.Table.from_pylist(rows[::-1], pa.schema(arrow_fields))


def _make_orders(rng):
    return _make_random_table(
        rng,
        "o_orderkey",
        30,
        o_custkey=(LONG, [None, 1]),
        o_orderstatus=(TEXT, [None, "", "O"]),
        o_orderdate=(pa.timestamp("us"), [None, datetime(2024, 3, 10, 2, 30)]),
    )


def _make_order_lines(rng):
    amounts = [None, float("nan"), float("inf"), -1.0, 2.0]
    line_items = _make_random_table(
        rng,
        "line_no",
        150,
        l_orderkey=(LONG, [*range(20, 40), *[25] * 10]),
        l_partkey=(LONG, [None, 1, 2]),
        l_linenumber=(pa.int32(), [None, 1, 2]),
        l_quantity=(pa.float64(), amounts),
        l_extendedprice=(pa.float64(), amounts),
    )
    return line_items.drop_columns("line_no")


def _make_accounts(rng):
    return _make_random_table(
        rng,
        "c_custkey",
        30,
        c_name=(TEXT, TEXTS),
        c_nationkey=(pa.int32(), [None, -(2**31)]),
        c_acctbal=(pa.float64(), [None, -0.0, 2.0, 2e23]),
        c_mktsegment=(TEXT, [None]),
    )
