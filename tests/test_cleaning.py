"""Tests for profiling and cleaning: individual validation rules, job reports and output directories."""

import pytest
from pyspark.sql import functions as F

from cartsift.errors import InputError
from cartsift.operators import cleaning, completeness, profiling, validity
from cartsift.plans import cleaning as jobs
from tests.support import NAN, assert_rows_equal, make_df, purchase, user, write_table

EXPORT = [
    *[user(id=1)] * 3,
    user(id=2),
    *[user(id=3, gender=None)] * 2,
    user(id=4, income=NAN),
    user(id=5, age=121, income=-1.0),
    user(id=6, phone_number=None),
    user(id=None, age=None),
]


@pytest.fixture
def export(tmp_path):
    write_table(tmp_path / "export" / "a.parquet", EXPORT[::2])
    write_table(tmp_path / "export" / "b.parquet", EXPORT[1::2])
    return str(tmp_path / "export")


@pytest.fixture
def target(tmp_path):
    """Return an output directory containing the result of a previous run."""
    write_table(tmp_path / "target" / "earlier.parquet", [user(id=999)])
    return str(tmp_path / "target")


def ids(df):
    return sorted(row.id or 0 for row in df.collect())


def test_validation_rules_at_boundary_values(spark):
    cases = [
        ({"age": 0, "income": 0.0, "purchase_history": purchase(avg_price=0)}, None),
        ({"age": 120, "income": NAN, "gender": None}, None),
        ({"registration_date": "2024-01-15 23:59:59"}, None),
        ({"phone_number": "", "login_history": '{"login_count": -0.9}'}, None),
        ({"phone_number": "555-0100转8"}, None),
        ({"age": 121, "income": -1.0}, ("age,income", "")),
        ({"age": -1, "phone_number": None}, ("age", "phone")),
        ({"purchase_history": purchase(avg_price="-1")}, ("avg_price", "")),
        ({"login_history": '{"login_count": -1}'}, ("login_count", "")),
        ({"registration_date": "2024-1-16"}, ("date_order", "")),
        ({"phone_number": "555-0100x12"}, ("phone", "")),
        (
            {"age": None, "last_login": "junk", "login_history": "{}"},
            ("", "age,login_count,date_order"),
        ),
    ]
    validated_df = validity.validate_users(
        make_df(
            spark,
            [
                user(id=user_id, **overrides)
                for user_id, (overrides, _) in enumerate(cases)
            ],
        )
    )
    reasons = {
        row.id: (row.broken_rules, row.unknown_rules)
        for row in validity.filter_invalid_rows(validated_df).collect()
    }
    assert [reasons.get(user_id) for user_id in range(len(cases))] == [
        reason for _, reason in cases
    ]
    assert ids(validity.filter_valid_rows(validated_df)) == [0, 1, 2, 3, 4]
    assert ids(validity.filter_valid_rows(validated_df, keep_unknown=True)) == [
        0,
        1,
        2,
        3,
        4,
        11,
    ]


def test_profile_registers_view_and_reports_schema_and_sample_rows(spark, export):
    stats_df, report = jobs.profile(spark, f"{export}/*.parquet", view="profiled")
    assert spark.sql("SELECT count(*) FROM profiled").first()[0] == len(EXPORT)
    assert report["columns"]["income"] == "double" and len(report["rows"]) == 5
    assert "newsletter" not in {row.column_name for row in stats_df.collect()}


def test_null_check_includes_nulls_in_examples(spark, tmp_path):
    source = write_table(
        tmp_path / "one.parquet", [user(age=None), user(age=7), user(), user()]
    )
    null_stats_df, report = jobs.check_missing(spark, source, ["age"])
    assert report["examples"] == {"age": ["NULL", "7", "30"]}
    assert_rows_equal(null_stats_df, [("age", 4, 1, 0.25, "25.0000%")])


def test_schema_check_is_case_sensitive_and_reports_all_missing_columns(
    spark, export, tmp_path, target
):
    renamed_df = (
        spark.read.parquet(export).withColumnRenamed("age", "Age").drop("gender")
    )
    renamed_df.write.parquet(source := str(tmp_path / "renamed"))
    with pytest.raises(InputError, match="absent: age, gender"):
        jobs.check_missing(spark, source)
    with pytest.raises(InputError, match="absent: age, gender"):
        jobs.clean(spark, source, target)
    assert ids(spark.read.parquet(target)) == [999]
    missing_columns_df = profiling.schema_report(renamed_df).filter("NOT is_present")
    assert_rows_equal(
        missing_columns_df,
        [(name, None, None, None, True, False) for name in ("age", "gender")],
    )


def test_unreadable_input_raises_error_with_path(spark, tmp_path):
    (tmp_path / "text.parquet").write_text("not Parquet")
    for name in ("nowhere", "text.parquet"):
        with pytest.raises(InputError, match=f"Cannot load Parquet data from .*{name}"):
            jobs.check_missing(spark, str(tmp_path / name))


def test_rejects_output_path_overlapping_input(spark, export, tmp_path):
    for overlapping_path in (
        export,
        f"{export}/clean",
        str(tmp_path),
        f"file:{export}/",
    ):
        with pytest.raises(InputError, match="overlaps"):
            jobs.deduplicate(spark, export, overlapping_path)


def test_examples_are_distinct_include_null_and_ignore_row_order_and_partitioning(
    spark,
):
    rows = [
        *[user(age=-1)] * 50,
        *(user(age=age, gender="FM"[age % 2]) for age in range(40)),
        user(income=None),
    ]
    first, second = (
        sorted(
            profiling.sample_column_values(df, ["age", "gender", "income"]).collect()
        )
        for df in (make_df(spark, rows), make_df(spark, rows[::-1]).repartition(3))
    )
    assert first == second and [row.position for row in first] == [1, 2, 3, 1, 2, 1, 2]
    examples = [row.example for row in first]
    assert len(set(map(int, examples[:3])) & set(range(-1, 40))) == 3
    assert sorted(examples[3:5]) == ["F", "M"] and examples[5:] == ["NULL", "1000.0"]


def test_rejects_input_glob_overlapping_output(spark, tmp_path):
    paths = [
        write_table(tmp_path / month / "users.parquet", [user()])
        for month in ("jan", "feb")
    ]
    for glob in ("*/*.parquet", "{jan,feb}", "fe?"):
        with pytest.raises(InputError, match="overlaps"):
            jobs.deduplicate(spark, f"{tmp_path}/{glob}", f"{tmp_path}/feb")
    assert spark.read.parquet(*paths).count() == 2


def test_deduplicate_overwrites_output_and_reports_removed_rows(spark, export, target):
    report = jobs.deduplicate(spark, export, target).report
    assert ids(spark.read.parquet(target)) == [0, 1, 2, 3, 4, 5, 6]
    assert report == {
        "rows_before": 10,
        "rows_after": 7,
        "removed": 3,
        "removed_ratio": 0.3,
    }


def test_remove_incomplete_returns_same_result_with_and_without_target(
    spark, export, target
):
    dry_run_result = jobs.remove_incomplete(spark, export)
    write_result = jobs.remove_incomplete(spark, export, target)
    assert (
        ids(dry_run_result.table)
        == ids(spark.read.parquet(target))
        == [1, 1, 1, 2, 5, 6]
    )
    assert dry_run_result.report == write_result.report
    assert dry_run_result.report["removed"] == 4
    assert dry_run_result.report["nulls"]["gender"] == {
        "null_count": 2,
        "null_ratio": 0.2,
    }
    assert dry_run_result.report["nulls"]["income"]["null_count"] == 0


def test_outlier_report_distinguishes_rule_hits_from_removed_rows(
    spark, export, target
):
    report = jobs.remove_outliers(spark, export, target).report
    assert ids(spark.read.parquet(target)) == [1, 1, 1, 2, 3, 3, 4]
    assert report["rules"]["age"] == {"hits": 1, "hit_ratio": 0.1}
    assert [
        report[name]
        for name in ("rule_hits", "violating_rows", "unknown_rows", "removed")
    ] == [2, 1, 2, 3]


def test_rules_can_be_overridden_and_extended(spark, export, target):
    rules = {
        **validity.build_user_rules(max_age=130),
        "income": F.lit(False),
        "staff": F.col("id") == 1,
    }
    assert ids(
        jobs.clean(spark, export, target, required=["id"], rules=rules).table
    ) == [2, 3, 4, 5]


def test_cleaning_reports_each_stage(spark, export, target):
    stages = jobs.clean(spark, export, target).report["stages"]
    assert ids(spark.read.parquet(target)) == [1, 2]
    counts = [
        (stage["stage"], stage["rows_in"], stage["rows_out"], stage["removed"])
        for stage in stages
    ]
    assert counts == [
        ("duplicates", 10, 7, 3),
        ("incomplete", 7, 4, 3),
        ("outliers", 4, 2, 2),
    ]


def test_cleaning_matches_sequential_jobs_and_is_idempotent(spark, awkward, tmp_path):
    source = f"{awkward}/user_records.parquet"
    deduped_path, complete_path, valid_path, cleaned_path, rerun_path = (
        str(tmp_path / name) for name in "abcde"
    )
    jobs.deduplicate(spark, source, deduped_path)
    jobs.remove_incomplete(spark, deduped_path, complete_path)
    cleaned_df = jobs.clean(spark, source, cleaned_path).table
    assert_rows_equal(
        cleaned_df, jobs.remove_outliers(spark, complete_path, valid_path).table
    )
    assert_rows_equal(cleaned_df, jobs.clean(spark, cleaned_path, rerun_path).table)
    assert_rows_equal(
        cleaned_df, cleaning.clean_rows(spark.read.parquet(source).repartition(7))
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward):
    users_df = spark.read.parquet(f"{awkward}/user_records.parquet")
    validated_df = validity.validate_users(users_df)
    splits = [
        (
            completeness.drop_incomplete(users_df),
            completeness.incomplete_rows(users_df),
        ),
        (
            validity.filter_valid_rows(validated_df),
            validity.filter_invalid_rows(validated_df),
        ),
    ]
    for valid_df, quarantined_df in splits:
        assert_rows_equal(
            valid_df.select(users_df.columns).union(
                quarantined_df.select(users_df.columns)
            ),
            users_df,
        )


def test_cleaning_preserves_extra_columns(spark, export, tmp_path, target):
    tagged_df = spark.read.parquet(export).withColumn("crm.tags", F.array(F.lit("a")))
    tagged_df.write.partitionBy("shard").parquet(source := str(tmp_path / "tagged"))
    assert [
        row["crm.tags"] for row in jobs.clean(spark, source, target).table.collect()
    ] == [["a"], ["a"]]
