import json
import traceback

import pytest

from docferry import (
    Derive,
    InvalidJob,
    RunContext,
    StageFailure,
    extract_stage,
    load_stage,
    run_job,
)
from docferry.cli import main
from docferry.jobs import declared_schemas, reconciling, upserting
from docferry.jobs.catalogue import JOBS
from docferry.plans.job import prepare_job
from docferry.plans.secrets import redact_secrets
from tests.support import assert_rows_equal, list_data_files, collect_rows


@pytest.fixture
def copy_job(spark, database):
    database.collection("items").write(spark.range(3))
    return [
        extract_stage(database.options("items"), "items"),
        load_stage("items", database.options("copy")),
    ]


def get_validation_faults(spark, job_config, context=RunContext()):
    with pytest.raises(InvalidJob) as exc_info:
        run_job(spark, job_config, context)
    return [
        (fault.stage_index, fault.setting, fault.problem)
        for fault in exc_info.value.faults
    ]


@pytest.mark.parametrize(
    "form", [list, lambda job: {"stages": job}, lambda job: json.dumps({"stages": job})]
)
def test_run_job_accepts_list_dict_or_json_string(spark, database, copy_job, form):
    result = run_job(spark, form(copy_job))
    assert [stage.name for stage in result.stages] == ["extract items", "load items"]
    assert result.frame.count() == database.read("copy").count() == 3


def test_custom_transform_runs_between_stages(spark, database, copy_job):
    double_ids_stage = Derive(
        "items", lambda df: df.selectExpr("id * 2 AS id"), ("items",)
    )
    run_job(spark, [copy_job[0], double_ids_stage, copy_job[1]])
    assert_rows_equal(database.read("copy"), [(0,), (2,), (4,)])


def test_all_validation_errors_are_reported_before_any_stage_runs(
    spark, database, copy_job, tmp_path
):
    invalid_stages = [
        {
            "type": "Load",
            "inputView": "items",
            "saveMode": "Upsert",
            "retries": 3,
            "numPartitions": 0,
        },
        extract_stage(
            {}, "other", schemaURI=str(tmp_path / "absent.json"), persist="yes"
        ),
        extract_stage("items", "other", environments="test"),
    ]
    assert sorted(get_validation_faults(spark, copy_job + invalid_stages)) == [
        (2, "name", "missing"),
        (2, "numPartitions", "invalid"),
        (2, "retries", "unknown"),
        (2, "saveMode", "invalid"),
        (3, "persist", "invalid"),
        (3, "schemaURI", "invalid"),
        (4, "environments", "invalid"),
        (4, "options", "invalid"),
    ]
    assert not database.collection("copy").exists()


@pytest.mark.parametrize(
    ("options", "settings", "fault"),
    [
        ({"onMatch": "Replace"}, {}, ("onMatch", "invalid")),
        ({"onMatch": "replaceOlder"}, {}, ("orderBy", "missing")),
        ({"onMatch": "merge", "idField": None}, {}, ("idField", "missing")),
        ({"orderBy": ["version"]}, {}, ("orderBy", "invalid")),
        ({}, {"saveMode": None}, ("saveMode", "invalid")),
        ({}, {"numPartitions": 2}, ("numPartitions", "invalid")),
    ],
)
def test_upsert_config_is_validated_before_execution(spark, options, settings, fault):
    stage = load_stage(
        "v", {"idField": "id", **options}, **{"saveMode": "Append", **settings}
    )
    assert get_validation_faults(spark, [stage]) == [(0, *fault)]


def test_filesystem_authentication_is_scoped_to_one_stage(
    spark, database, copy_job, tmp_path
):
    (tmp_path / "schema.json").write_text(
        '[{"name": "id", "type": "long", "metadata": {"private": true}}]'
    )
    # The ViewFS mount stands in for a credential: the URI is unreadable without it.
    auth_config = {"fs.viewfs.mounttable.vault.link./data": tmp_path.as_uri()}
    options = {**database.options("items"), "uri": "viewfs://vault/data"}
    stage = extract_stage(options, "items", schemaURI="viewfs://vault/data/schema.json")
    assert get_validation_faults(spark, [stage]) == [(0, "schemaURI", "invalid")]

    items_df = run_job(spark, [{**stage, "authentication": auth_config}]).frame
    assert items_df.count() == 3 and items_df.schema["id"].metadata == {"private": True}
    assert auth_config.keys().isdisjoint(spark.conf.getAll)

    assert get_validation_faults(spark, [stage]) == [(0, "schemaURI", "invalid")]
    with pytest.raises(StageFailure):
        run_job(spark, [extract_stage(options, "items")])


def test_unsupported_authentication_fails_validation(spark):
    assert prepare_job(
        spark, [extract_stage({}, "v", authentication={"method": "none"})]
    )
    stage = extract_stage({}, "v", authentication={"method": "magic"})
    assert get_validation_faults(spark, [stage]) == [(0, "authentication", "invalid")]


def test_json_validation_error_includes_stage_line_number(spark):
    job_json = '{"stages": [\n{"type": "Load", "name": "a", "inputView": "v"},\n\n{"type": "Load", "name": "b"}]}'
    with pytest.raises(
        InvalidJob, match=r"stage 1 \(b\) at line 4: inputView is missing"
    ):
        run_job(spark, job_json)


@pytest.mark.parametrize("settings", ["", "[]", '{"stages": 1}', {"steps": []}])
def test_job_requires_stages_array(spark, settings):
    assert get_validation_faults(spark, settings) == [(-1, "stages", "invalid")]


@pytest.mark.parametrize("uri", ["", "no-such-scheme://host/schema.json"])
def test_schema_uri_is_validated_even_when_schema_view_takes_precedence(spark, uri):
    stage = extract_stage({}, "v", schemaView="fields", schemaURI=uri)
    assert get_validation_faults(spark, [stage]) == [(0, "schemaURI", "invalid")]


@pytest.mark.parametrize(
    ("context", "names"),
    [
        (RunContext("test"), ["anywhere", "testing"]),
        (RunContext("Test"), ["anywhere"]),
        (
            RunContext("staging", ignore_environments=True),
            ["anywhere", "testing", "nowhere"],
        ),
    ],
)
def test_stages_are_filtered_by_environment(spark, context, names):
    stage_envs = {"anywhere": None, "testing": ["production", "test"], "nowhere": []}
    stages = [
        load_stage("v", {}, name=name, environments=environments)
        for name, environments in stage_envs.items()
    ]
    assert [step.label.name for step in prepare_job(spark, stages, context)] == names


def test_skipped_stage_is_validated_without_fetching_schema(spark):
    skipped_stage = extract_stage(
        {}, "v", environments=["production"], schemaURI="/only/in/production.json"
    )
    assert run_job(spark, [skipped_stage], RunContext("test")).frame is None
    assert get_validation_faults(
        spark, [{**skipped_stage, "retries": 1}], RunContext("test")
    ) == [(0, "retries", "unknown")]


def test_stage_failure_aborts_job(spark, database, copy_job):
    with pytest.raises(StageFailure) as exc_info:
        run_job(
            spark,
            [
                extract_stage(database.options("absent"), "absent", name="first"),
                *copy_job,
            ],
        )
    assert (
        exc_info.value.stage_name == "first"
        and not database.collection("copy").exists()
    )


def test_stages_with_same_name_are_distinguished_by_index_and_id(spark, database):
    spark.range(1).createOrReplaceTempView("items")
    stage = load_stage(
        "items", database.options("items"), name="copy", saveMode="ErrorIfExists"
    )
    stages = [
        {**stage, "environments": []},
        {**stage, "id": 7},
        {**stage, "id": "guard", "description": "Only if new"},
    ]
    assert [step.label for step in prepare_job(spark, stages)][0] == (
        1,
        "Load",
        "copy",
        "7",
        None,
    )
    with pytest.raises(StageFailure) as exc_info:
        run_job(spark, stages)
    assert exc_info.value.label == (2, "Load", "copy", "guard", "Only if new")


def test_stage_failure_redacts_password(spark, database):
    # Pass a dummy password as the codec name so that it appears in Spark's own error message.
    password = "made-up-" + "password"
    options = database.options("items", compression=password, password=password)
    spark.range(1).createOrReplaceTempView("items")
    ((_, stage),) = prepare_job(spark, [load_stage("items", options)])
    with pytest.raises(StageFailure, match=r"\*\*\*") as exc_info:
        run_job(spark, [stage])
    assert password not in "".join(
        [
            *traceback.format_exception(exc_info.value),
            str(exc_info.value.detail),
            repr(stage),
        ]
    )


def test_passwords_in_connection_strings_are_redacted():
    # Both passwords are dummy test values.
    options = {
        "uri": "store://ann:p@ss@db.invalid/shop",
        "url": "jdbc:x://db.invalid;user=ann;Password=other",
    }
    assert (
        redact_secrets(f"{options['uri']} refused other", options)
        == "store://ann:***@db.invalid/shop refused ***"
    )


@pytest.mark.parametrize(
    "job",
    [
        declared_schemas.label_from_schema_file,
        declared_schemas.label_from_schema_view,
        declared_schemas.list_column_metadata,
        declared_schemas.load_masked_copy,
    ],
)
def test_missing_or_invalid_schema_returns_empty_result(
    spark, database, sample_dir, job
):
    for table in ("typed_rows", "text_rows", "customer_docs"):
        database.collection(table).write(
            spark.read.parquet(f"{sample_dir}/{table}.parquet")
        )
    files_df, fields_df = (
        spark.read.parquet(f"{sample_dir}/schema_{name}.parquet")
        for name in ("files", "fields")
    )
    # Synthetic test data: one schema file is missing and the rest are truncated.
    truncated_df = files_df.filter("uri NOT LIKE '%typed%'").selectExpr(
        "uri", "'[' AS file_text"
    )
    database.collection("schema_files").write(truncated_df)
    database.collection("schema_fields").write(
        fields_df.union(fields_df.filter("schema_name = 'customer_docs'"))
    )
    result_df = job(spark, database.folder)
    assert result_df.isEmpty() and result_df.dtypes == job(spark, sample_dir).dtypes


@pytest.mark.parametrize(
    "job", [upserting.replace_customers, upserting.merge_into_customers]
)
def test_upsert_is_idempotent(spark, awkward_dir, database, job):
    job(spark, awkward_dir, database.folder)
    first_run_rows = collect_rows(database.read("customer_docs"))
    assert (
        job(spark, awkward_dir, database.folder)
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
    assert_rows_equal(database.read("customer_docs"), first_run_rows)


@pytest.mark.parametrize(
    "job", [reconciling.repair_copy, reconciling.reload_changed_days]
)
def test_second_repair_rewrites_no_files(spark, awkward_dir, database, job):
    job(spark, awkward_dir, database.folder)
    first_run_files = list_data_files(database.collection("altered_rows"))
    job(spark, awkward_dir, database.folder)
    assert list_data_files(database.collection("altered_rows")) == first_run_files


@pytest.fixture
def command_line(spark, capsys, monkeypatch):
    monkeypatch.setattr("docferry.cli.build_session", lambda *_: spark)
    return lambda *args: (main(list(args)), *capsys.readouterr())


@pytest.fixture
def command(command_line, tmp_path):
    def run(subcommand, stages, *flags):
        (tmp_path / "job.json").write_text(json.dumps({"stages": stages}))
        return command_line(subcommand, str(tmp_path / "job.json"), *flags)

    return run


def test_cli_prints_details_for_each_stage(command, copy_job):
    stages = [{**stage, "environments": ["test"]} for stage in copy_job]
    exit_code, stdout, _ = command("run", stages, "--environment=test")
    assert (
        exit_code,
        [json.loads(line).get("records") for line in stdout.splitlines()],
    ) == (0, [None, 3])


def test_cli_distinguishes_validation_errors_from_stage_failures(
    command, database, copy_job
):
    assert (
        command("check", copy_job) == (0, "", "")
        and not database.collection("copy").exists()
    )
    exit_code, _, stderr = command("check", [{"type": "Load"}])
    assert exit_code == 2 and "inputView is missing" in stderr
    exit_code, _, stderr = command(
        "run", [extract_stage(database.options("absent"), "absent")]
    )
    assert exit_code == 1 and json.loads(stderr)["outputView"] == "absent"


def test_cli_check_applies_same_validation_as_run(command):
    exit_code, _, stderr = command("check", [load_stage("v", {}, numPartitions=0)])
    assert exit_code == 2 and "at line 1: numPartitions is invalid" in stderr


def test_cli_compare_exit_code_reflects_collection_equality(
    spark, command_line, database
):
    original = database.collection("original")
    duplicated = database.collection("doubled")
    original.write(spark.range(2))
    duplicated.write(spark.range(2).union(spark.range(2)))
    assert command_line("compare", original.path, duplicated.path)[0] == 0
    exit_code, stdout, _ = command_line(
        "compare", original.path, duplicated.path, "--exact"
    )
    assert (exit_code, json.loads(stdout)["actual_only"]) == (3, 2)
    assert command_line("compare", *[database.collection("absent").path] * 2)[0] == 2


def test_cli_lists_and_runs_builtin_jobs(command_line, awkward_dir, database):
    listed = [line.split(maxsplit=1) for line in command_line("jobs")[1].splitlines()]
    assert [name for name, _ in listed] == list(JOBS) and all(
        description.endswith(".") for _, description in listed
    )
    output_args = ("--target", database.folder, "--output", f"{database.folder}/result")
    assert command_line("job", "flatten_contacts", awkward_dir, *output_args)[0] == 0
    assert_rows_equal(
        database.read("result"), collect_rows(database.read("customer_contacts"))
    )
    assert command_line("job", "stringify", awkward_dir, *output_args)[0] == 2


def test_builtin_job_fails_on_missing_input(command_line, database):
    exit_code, _, stderr = command_line("job", "stringify", database.folder)
    assert exit_code == 2 and "no collection typed_rows" in stderr
