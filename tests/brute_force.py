"""Unoptimized pure-Python reference implementations of the jobs, independent of the library code."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
KINDS = {
    list: "array",
    bool: "boolean",
    float: "double",
    int: "integer",
    dict: "object",
    str: "string",
}
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}\.[0-9]{3}"
HIGH_PRECISION_CONTEXT = Context(prec=100)


def decode(text):
    """Parse JSON text, returning the ``ValueError`` class as a sentinel if it is invalid."""
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return ValueError


def documents(reports):
    """Return (report, parsed body) for each report whose body is a JSON object."""
    return [
        (report, body)
        for report in reports
        if isinstance(body := decode(report["body"]), dict)
    ]


def get_at_path(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def infer_merged_schema(bodies):
    def walk(prefix, indexed_values):
        values_by_field = defaultdict(list)
        for doc_index, value in indexed_values:
            for name, child in (
                value.items()
                if isinstance(value, dict)
                else (("[]", child) for child in value)
            ):
                values_by_field[name] += [] if child is None else [(doc_index, child)]
        for name, values in values_by_field.items():
            value_types = {type(value) for _, value in values}
            type_mapping = {
                "int": "bigint",
                "float": "double",
                "float int": "double",
                "bool": "boolean",
            }
            type_mapping |= {"dict": "struct", "list": "array"}
            field_type = type_mapping.get(
                " ".join(sorted(value_type.__name__ for value_type in value_types)),
                "string",
            )
            yield prefix + name, field_type, len({doc_index for doc_index, _ in values})
            if field_type in ("struct", "array"):
                yield from walk(f"{prefix}{name}/", values)

    return list(walk("", list(enumerate(bodies))))


def normalize_report(body):
    start_time, pid, clean_stop, tags = (
        body.get(name) for name in ("startTime", "pid", "cleanStop", "tags")
    )
    if type(start_time) is int:
        started_at = (
            EPOCH + timedelta(milliseconds=start_time)
            if 0 <= start_time < 253_402_300_800_000
            else None
        )
    else:
        text = start_time.get("$date") if isinstance(start_time, dict) else start_time
        started_at = (
            try_convert(datetime.fromisoformat, INSTANT + "Z", text)
            if isinstance(text, str)
            else None
        )
    if type(pid) is not int:
        pid = try_convert(int, "[0-9]{1,18}", pid) if isinstance(pid, str) else None
    tag_list = [tags] if isinstance(tags, str) else tags
    string_tags = (
        [tag for tag in tag_list if isinstance(tag, str)]
        if isinstance(tag_list, list)
        else None
    )
    return (
        started_at,
        pid,
        (
            bool(clean_stop)
            if isinstance(clean_stop, int) and clean_stop in (0, 1)
            else None
        ),
        string_tags,
    )


def try_convert(convert, pattern, text):
    try:
        return convert(text) if re.fullmatch(pattern, text, re.DOTALL) else None
    except (ValueError, ArithmeticError):
        return None


def _make_bounded_converter(limit, convert):
    def convert_in_range(text):
        value = convert(text)
        return value if -limit <= value < limit else None

    return convert_in_range


def _decimal(text):
    value = Decimal(text).quantize(
        Decimal("1E-18"), ROUND_HALF_UP, HIGH_PRECISION_CONTEXT
    )
    return value if value.copy_abs() < 10**20 else None


FEED_RULES = {
    "boolean_datum": (lambda text: text == "true", "true|false"),
    "date_datum": (date.fromisoformat, "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "decimal_datum": (_decimal, NUMBER),
    "double_datum": (
        lambda text: None if abs(float(text)) == float("inf") else float(text),
        NUMBER,
    ),
    "integer_datum": (_make_bounded_converter(2**31, int), "[+-]?[0-9]+"),
    "long_datum": (_make_bounded_converter(2**63, int), "[+-]?[0-9]+"),
    "string_datum": (str, ".*"),
    "time_datum": (
        lambda text: time.fromisoformat(text).isoformat(),
        "([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}",
    ),
    "timestamp_datum": (
        datetime.fromisoformat,
        INSTANT + "(Z|[+-][0-9]{2}:[0-5][0-9])",
    ),
}


def typed_line(line):
    values, failed_columns = [], []
    for name, (convert, pattern) in FEED_RULES.items():
        required = name == "boolean_datum"
        text = (line[name] or "") if required else (line[name] or "").strip(" \t\r\n")
        missing = text in ("", "null")
        values.append(None if missing else try_convert(convert, pattern, text))
        if values[-1] is None and (required or not missing):
            failed_columns.append(name)
    return line["line_id"], *values, ",".join(failed_columns)


def format_double(value):
    if value != value or abs(value) == float("inf"):
        return json.dumps(value)
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def as_text(value):
    match value:
        case None | str():
            return value
        case float():
            return format_double(value)
        case Decimal():
            return f"{value:f}"
        case datetime():
            return (
                value.astimezone(UTC)
                .strftime("%Y-%m-%d %H:%M:%S.%f")
                .rstrip("0")
                .rstrip(".")
            )
        case _:
            return str(value).lower()


def as_json(value):
    match value:
        case dict():
            return (
                "{"
                + ",".join(
                    f"{as_json(k)}:{as_json(v)}"
                    for k, v in value.items()
                    if v is not None
                )
                + "}"
            )
        case list():
            return "[" + ",".join(map(as_json, value)) + "]"
        case str():
            escaped = (
                json.dumps(character, ensure_ascii=False)[1:-1] for character in value
            )
            return '"' + "".join(e[:2] + e[2:].upper() for e in escaped) + '"'
        case float():
            return (
                format_double(value)
                if abs(value) < float("inf")
                else f'"{format_double(value)}"'
            )
        case Decimal():
            return str(value)
        case datetime():
            return (
                '"'
                + value.astimezone(UTC)
                .isoformat(timespec="milliseconds")
                .replace("+00:00", "Z")
                + '"'
            )
        case date():
            return f'"{value}"'
        case _:
            return json.dumps(value)
