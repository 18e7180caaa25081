"""Compare jobs with pure Python reference implementations where SQL cannot express the result for all inputs."""

import hashlib
import math
from collections import Counter, defaultdict
from functools import reduce
from itertools import pairwise

from docferry.jobs import (
    converting,
    declared_schemas,
    extracting,
    loading,
    reconciling,
    reporting,
    running,
    schemaless,
)
from tests import brute_force as plain
from tests.support import assert_rows_equal, collect_rows, read_table_rows


def read_documents(data_dir):
    return plain.documents(read_table_rows(data_dir, "startup_docs"))


def group_by_key(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def distinct(values):
    return len(set(values) - {None})


def string(value):
    return value if isinstance(value, str) else None


def test_extracts_report_fields(spark, data_dir):
    paths = [
        "hostname",
        "pid",
        "cmdLine/net/port",
        "cmdLine/storage/engine",
        "buildinfo/version",
        "agent.rev",
    ]
    expected = [
        (
            report["doc_id"],
            report["customer_id"],
            *(
                plain.as_text(plain.get_at_path(body, *path.split("/")))
                for path in paths
            ),
            len(body["warnings"]) if isinstance(body.get("warnings"), list) else None,
        )
        for report, body in read_documents(data_dir)
    ]
    assert_rows_equal(extracting.extract_documents(spark, data_dir), expected)
    assert {name for _, body in read_documents(data_dir) for name in body} < set(
        spark.table("reports").columns
    )


def test_infers_merged_schema(spark, data_dir):
    expected = plain.infer_merged_schema([body for _, body in read_documents(data_dir)])
    assert_rows_equal(schemaless.infer_collection_schema(spark, data_dir), expected)


def test_sampled_fill_rates_are_within_tolerance(spark, data_dir):
    bodies = [body for _, body in read_documents(data_dir)]
    non_null_counts = Counter(
        name for body in bodies for name, value in body.items() if value is not None
    )
    fill_rates = dict(
        map(tuple, schemaless.infer_schema_sampled(spark, data_dir).collect())
    )
    assert (
        fill_rates
        and {name for name, count in non_null_counts.items() if count >= 200}
        <= fill_rates.keys()
        <= non_null_counts.keys()
    )
    for name, fill_rate in fill_rates.items():
        assert 0 < fill_rate <= 1 and abs(
            fill_rate - non_null_counts[name] / len(bodies)
        ) <= 10 / math.sqrt(len(bodies))


def test_checks_schema_conformance(spark, awkward_dir):
    bodies = [body for _, body in read_documents(awkward_dir)]
    declared_types = {
        "pid": "long",
        "hostname": None,
        "uptimeSec": "integer",
        "rackLoad": "decimal",
    }
    declared_types |= {
        "cleanStop": "Boolean",
        "startTime": "timestamp",
        "neverSent": "boolean",
    }
    accepted_types = {
        "long": [int],
        "integer": [int],
        "decimal": [int, float],
        "timestamp": [str],
        "boolean": [bool],
    }
    expected = []
    for name in {*declared_types, *(name for body in bodies for name in body)}:
        values = [body[name] for body in bodies if body.get(name) is not None]
        matching = sum(
            type(value) in accepted_types.get(declared_types.get(name), [])
            for value in values
        )
        missing = len(bodies) - len(values)
        expected.append(
            (
                name,
                name in declared_types,
                declared_types.get(name),
                missing,
                matching,
                len(values) - matching,
            )
        )
    assert_rows_equal(schemaless.check_conformance(spark, awkward_dir), expected)


def test_tracks_monthly_schema_drift(spark, awkward_dir):
    docs_by_month = group_by_key(
        read_documents(awkward_dir), lambda pair: pair[0]["stored_at"].strftime("%Y-%m")
    )

    def get_non_null_values(month, name):
        return [
            body[name] for _, body in docs_by_month[month] if body.get(name) is not None
        ]

    def get_observed_types(month, name):
        return (
            ",".join(
                sorted(
                    {
                        plain.KINDS[type(value)]
                        for value in get_non_null_values(month, name)
                    }
                )
            )
            or None
        )

    expected = []
    for previous_month, current_month in pairwise(sorted(docs_by_month)):
        for name in {
            name
            for _, body in docs_by_month[previous_month] + docs_by_month[current_month]
            for name in body
        }:
            old_types = get_observed_types(previous_month, name)
            new_types = get_observed_types(current_month, name)
            if old_types != new_types:
                change = (
                    "added"
                    if old_types is None
                    else "removed" if new_types is None else "retyped"
                )
                expected.append(
                    (
                        current_month,
                        name,
                        old_types,
                        new_types,
                        change,
                        len(get_non_null_values(current_month, name)),
                    )
                )
    assert_rows_equal(schemaless.track_drift(spark, awkward_dir), expected)


def test_normalizes_conflicting_fields(spark, awkward_dir):
    expected = [
        (report["doc_id"], *plain.normalize_report(body))
        for report, body in read_documents(awkward_dir)
    ]
    assert_rows_equal(
        schemaless.normalize_conflicting_fields(spark, awkward_dir), expected
    )


def test_quarantines_malformed_documents(spark, awkward_dir):
    expected = []
    for report in read_table_rows(awkward_dir, "startup_docs"):
        if not isinstance(value := plain.decode(report["body"]), dict):
            is_empty = not (report["body"] or "").strip(" \t\r\n")
            reason = (
                "empty"
                if is_empty
                else "malformed" if value is ValueError else "not_object"
            )
            expected.append(
                (report["doc_id"], report["customer_id"], report["body"], reason)
            )
    assert_rows_equal(
        schemaless.quarantine_malformed_documents(spark, awkward_dir), expected
    )


def test_aggregates_reports_by_segment_and_build(spark, awkward_dir):
    segments = {
        row["customer_id"]: row["segment"]
        for row in read_table_rows(awkward_dir, "customer_docs")
    }

    def get_group_key(pair):
        customer_id = pair[0]["customer_id"]
        match_status = (
            "none"
            if customer_id is None
            else "matched" if customer_id in segments else "dangling"
        )
        return (
            match_status,
            segments.get(customer_id),
            string(plain.get_at_path(pair[1], "buildinfo", "version")),
        )

    expected = [
        (
            *group_key,
            len(pairs),
            distinct(report["customer_id"] for report, _ in pairs),
            distinct(string(body.get("hostname")) for _, body in pairs),
            max(report["stored_at"] for report, _ in pairs),
        )
        for group_key, pairs in group_by_key(
            read_documents(awkward_dir), get_group_key
        ).items()
    ]
    assert_rows_equal(reporting.join_collections(spark, awkward_dir), expected)


def test_totals_are_exact_or_null_on_overflow(spark, awkward_dir):
    segments = {
        row["customer_id"]: row["segment"]
        for row in read_table_rows(awkward_dir, "customer_docs")
    }

    def get_group_key(row):
        return segments.get(row["customer_id"]), row["date_datum"] and row[
            "date_datum"
        ].strftime("%Y-%m")

    def sum_or_none(rows, column):
        values = [row[column] for row in rows if row[column] is not None]
        exact_sum = (
            reduce(plain.HIGH_PRECISION_CONTEXT.add, values, 0) if values else None
        )
        return exact_sum if values and exact_sum.copy_abs() < 10**20 else None

    expected = [
        (
            *group_key,
            len(rows),
            distinct(row["customer_id"] for row in rows),
            sum_or_none(rows, "integer_datum"),
            sum_or_none(rows, "decimal_datum"),
        )
        for group_key, rows in group_by_key(
            read_table_rows(awkward_dir, "typed_rows"), get_group_key
        ).items()
    ]
    assert_rows_equal(reporting.extract_transform_load(spark, awkward_dir), expected)


def test_partition_key_profile_is_within_tolerance(spark, data_dir):
    records = read_table_rows(data_dir, "typed_rows")
    profile = reporting.profile_partition_keys(spark, data_dir).collect()
    assert len(profile) == 6
    for row in profile:
        counts = Counter(record[row.column_name] for record in records)
        assert (row.records, row.null_records) == (len(records), counts.pop(None, 0))
        assert abs(row.distinct_values - len(counts)) <= max(2, 0.05 * len(counts))
        assert abs(row.top_records - max(counts.values())) <= max(
            1, 0.01 * len(records)
        )


def test_converts_values_to_strings(spark, data_dir):
    expected = [
        tuple(map(plain.as_text, row.values()))
        for row in read_table_rows(data_dir, "typed_rows")
    ]
    assert_rows_equal(converting.stringify(spark, data_dir), expected)


def test_serializes_rows_to_json(spark, data_dir):
    expected = [
        (row["record_id"], plain.as_json(row))
        for row in read_table_rows(data_dir, "typed_rows")
    ]
    assert_rows_equal(converting.rows_to_json(spark, data_dir), expected)


def test_row_fingerprint_is_sha512_of_canonical_json(spark, data_dir):
    expected = [
        (
            row["record_id"],
            hashlib.sha512(
                plain.as_json(dict(sorted(row.items()))).encode()
            ).hexdigest(),
        )
        for row in read_table_rows(data_dir, "typed_rows")
    ]
    assert_rows_equal(reconciling.fingerprint_rows(spark, data_dir), expected)


def test_exports_nested_json_lines(spark, data_dir):
    expected = [
        (row["customer_id"], plain.as_json(row))
        for row in read_table_rows(data_dir, "customer_docs")
    ]
    assert_rows_equal(converting.export_nested_json(spark, data_dir), expected)


def test_casts_text_feed_to_typed_columns(spark, data_dir):
    assert_rows_equal(
        converting.type_text_feed(spark, data_dir),
        map(plain.typed_line, read_table_rows(data_dir, "text_rows")),
    )


def test_text_feed_ingestion_reports_metrics_per_file(spark, awkward_dir):
    deduplicated_lines = {
        line["line_id"]: line for line in read_table_rows(awkward_dir, "text_rows")
    }.values()
    expected = []
    for source_file, group in group_by_key(
        deduplicated_lines, lambda line: line["source_file"]
    ).items():
        typed_lines = list(map(plain.typed_line, group))
        failures = [line[-1].split(",") for line in typed_lines if line[-1]]
        integer_sum = sum(line[5] or 0 for line in typed_lines if not line[-1])
        expected.append(
            (
                source_file,
                len(typed_lines) - len(failures),
                len(failures),
                sum(map(len, failures)),
                integer_sum,
            )
        )
    assert_rows_equal(converting.ingest_text_feed(spark, awkward_dir), expected)


def compute_report_lengths(data_dir):
    reports = read_table_rows(data_dir, "startup_docs")
    return [
        (
            row["doc_id"],
            row["customer_id"],
            None if row["body"] is None else len(row["body"]),
        )
        for row in reports
    ]


def compute_customer_report_totals(data_dir):
    groups = group_by_key(compute_report_lengths(data_dir), lambda row: row[1])
    return [
        (customer_id, len(rows), sum(row[2] or 0 for row in rows))
        for customer_id, rows in groups.items()
    ]


def test_rows_are_evenly_distributed_across_partitions_and_files(spark, data_dir):
    expected = compute_report_lengths(data_dir)
    for job, location_column in (
        (extracting.extract_evenly, "partition_no"),
        (loading.load_evenly, "file_name"),
    ):
        result_df = job(spark, data_dir)
        row_counts = Counter(row[location_column] for row in collect_rows(result_df))
        assert (
            len(row_counts) == 32
            and max(row_counts.values()) <= 1.1 * len(expected) / 32 + 10
        )
        assert_rows_equal(result_df.drop(location_column), expected)


def test_each_customer_maps_to_one_partition_or_file(spark, data_dir):
    assert_rows_equal(
        extracting.extract_by_customer(spark, data_dir).drop("partition_no"),
        compute_customer_report_totals(data_dir),
    )
    assert_rows_equal(
        loading.load_by_customer(spark, data_dir).drop("file_name"),
        compute_customer_report_totals(data_dir),
    )


def test_each_composite_key_maps_to_one_partition(spark, data_dir):
    result_df = extracting.extract_by_customer_and_date(spark, data_dir)
    row_counts = Counter(
        (row["customer_id"], row["date_datum"])
        for row in read_table_rows(data_dir, "typed_rows")
    )
    assert_rows_equal(
        result_df.drop("partition_no"),
        [(*key, count) for key, count in row_counts.items()],
    )
    assert {row["partition_no"] for row in collect_rows(result_df)} <= set(range(32))


def test_writes_one_partition_directory_per_date(spark, data_dir):
    result_df = loading.load_by_date(spark, data_dir)
    assert_rows_equal(
        result_df.drop("folder_name"), read_table_rows(data_dir, "typed_rows")
    )
    pairs = {(row["date_datum"], row["folder_name"]) for row in collect_rows(result_df)}
    assert (
        len(pairs)
        == len({day for day, _ in pairs})
        == len({folder for _, folder in pairs})
    )


def test_extract_profile_reports_metrics_per_view(spark, data_dir):
    metrics = {
        row["output_view"]: row
        for row in collect_rows(extracting.profile_extracts(spark, data_dir))
    }
    line_count = len(read_table_rows(data_dir, "text_rows"))
    assert {
        view: (m["persist"], m["output_columns"], m["records"], m["input_files"])
        for view, m in metrics.items()
    } == {
        "plain": (False, 9, None, 1),
        "spread": (False, 12, None, 1),
        "cached": (True, 11, line_count, 1),
        "fallback": (False, 2, 0, 0),
    }
    assert metrics["spread"]["num_partitions"] == 32


def test_reports_validation_errors_in_stored_job_configs(spark, awkward_dir):
    unnamed = "unnamed stage"
    expected = [
        (job_id, -1, unnamed, "stages", "invalid") for job_id in (0, 1, 2, 3, 4, 6, 7)
    ]
    expected += [
        (8, i, name, "type", "invalid")
        for i, name in enumerate([unnamed, unnamed, "untyped", unnamed, ""])
    ]
    expected += [
        (9, 0, unnamed, setting, "missing") for setting in ("name", "outputView")
    ]
    expected += [
        (9, 1, unnamed, setting, "missing") for setting in ("name", "inputView")
    ]
    expected += [
        (10, 0, unnamed, setting, "invalid") for setting in ("name", "saveMode")
    ]
    expected += [
        (11, 0, "b", setting, "unknown")
        for setting in ("persist", "outputView", "Name")
    ]
    expected += [
        (12, 0, "c", setting, "invalid") for setting in ("numPartitions", "persist")
    ]
    expected += [
        (13, 0, "d", setting, "invalid") for setting in ("numPartitions", "partitionBy")
    ]
    assert_rows_equal(running.validate_job_configs(spark, awkward_dir), expected)


def test_validates_schema_files_and_lists_columns(spark, awkward_dir):
    valid_schemas = {
        "typed_rows": [
            ("long_datum", "string", False),
            ("Record_id", "bigint", True),
            ("double_datum", "decimal(38,38)", True),
            ("date_datum", "date", True),
            ("with.dot", "timestamp", True),
        ],
        "text_rows": [("line_id", "bigint", True)],
        "customer_docs": [("address", "string", True), ("EMAIL", "string", True)],
        "twins": [(name, "string", True) for name in ("a", "A", "")],
        "no_fields": [],
    }
    expected = []
    for file in read_table_rows(awkward_dir, "schema_files"):
        fields = valid_schemas.get(
            file["uri"].removeprefix("schemas/").removesuffix(".json")
        )
        if fields is None:
            expected.append((file["uri"], 0, False, None, None, None))
        else:
            expected += [
                (file["uri"], ordinal, True, *field)
                for ordinal, field in enumerate(fields, 1)
            ]
    assert_rows_equal(
        declared_schemas.validate_schema_files(spark, awkward_dir), expected
    )


def build_expected_catalogue(spark, data_dir, table, labels):
    rows = read_table_rows(data_dir, table)
    return [
        (
            name,
            ordinal,
            dtype,
            *labels.get(name, (None, None)),
            sum(row[name] is not None for row in rows),
        )
        for ordinal, (name, dtype) in enumerate(
            spark.read.parquet(f"{data_dir}/{table}.parquet").dtypes, 1
        )
    ]


def test_schema_file_metadata_requires_exact_column_name_match(spark, awkward_dir):
    expected = build_expected_catalogue(
        spark, awkward_dir, "typed_rows", {"long_datum": (True, 2**40)}
    )
    assert_rows_equal(
        declared_schemas.label_from_schema_file(spark, awkward_dir), expected
    )


def test_schema_view_takes_precedence_over_schema_file(spark, awkward_dir):
    expected = build_expected_catalogue(
        spark, awkward_dir, "text_rows", {"date_datum": (True, 3)}
    )
    assert_rows_equal(
        declared_schemas.label_from_schema_view(spark, awkward_dir), expected
    )


def test_only_scalar_metadata_is_listed(spark, awkward_dir):
    entries = [
        ("flag", 0, False, None, None, None),
        ("text", 0, None, "", None, None),
        ("private", 0, None, "yes", None, None),
        ("texts", 1, None, "a", None, None),
        ("texts", 2, None, "a", None, None),
        ("whole", 0, None, None, -(2**63), None),
        ("fraction", 0, None, None, None, 2.0),
        ("large", 0, None, None, None, 1e20),
        ("securityLevel", 0, None, None, None, 7.0),
    ]
    assert_rows_equal(
        declared_schemas.list_column_metadata(spark, awkward_dir),
        [("address", *entry) for entry in entries],
    )


def test_loads_masked_copy(spark, awkward_dir):
    expected = [
        (row["customer_id"], None, row["email"], row["segment"], row["balance"], None)
        for row in read_table_rows(awkward_dir, "customer_docs")
    ]
    assert_rows_equal(declared_schemas.load_masked_copy(spark, awkward_dir), expected)
    assert spark.table("published_customers").filter("contacts IS NOT NULL").isEmpty()
