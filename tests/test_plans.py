"""Check physical plans for performance problems that timings on small tables would not reveal."""

import re
from datetime import date

import pytest

from loadwright.plans.chores import views
from loadwright.plans.cities import analyses as city_analyses
from loadwright.plans.cities import loads as city_loads
from loadwright.plans.cities import records as cities
from loadwright.plans.clinical import analyses, exports, loads, patterns, reports
from loadwright.plans.training import verdicts
from loadwright.plans.users import audits
from loadwright.plans.users import loads as user_loads
from loadwright.plans.users import records as users
from loadwright.sinks.daily import filter_by_days
from tests.support import get_query_plan

# Maps each job to the Python UDFs it is allowed to run.
EXPECTED_PYTHON_UDFS = {
    reports.disease_by_sex: set(),
    analyses.link_integrity_audit: set(),
    exports.dump_repair: {"parse_exactly"},
    loads.diagnosis_serial_ids: set(),
    patterns.disease_pairs: {"_multiply_blocks"},
    patterns.patient_segments: set(),
    patterns.frequent_disease_sets: set(),
    verdicts.model_daily_summary: set(),
    audits.user_identity_clusters: {"parse_exactly"},
    audits.user_records_explode: {"parse_exactly"},
    user_loads.user_runs_replay: {"parse_exactly", "play"},
    city_loads.staging_file_scan: set(),
    city_analyses.city_refresh_diff: {"parse_exactly"},
    views.clinical_totals: set(),
}


@pytest.mark.parametrize("job", EXPECTED_PYTHON_UDFS, ids=lambda job: job.__name__)
def test_no_cross_join_single_partition_bottleneck_or_unexpected_udf(
    spark, small_dir, written_plans, job
):
    result_df = job(spark, small_dir)
    for plan in [*written_plans, get_query_plan(result_df)]:
        assert not re.search("CartesianProduct|NestedLoopJoin|Coalesce", plan)
        assert not ("SinglePartition" in plan and re.search("Window|InArrow", plan))
        python_udfs = re.findall(
            r"\) \w*(?:Python|InArrow)\nInput.*\nArguments: \[?(\w+)", plan
        )
        assert set(python_udfs) <= EXPECTED_PYTHON_UDFS[job]
        assert bool(python_udfs) == bool(re.search("EvalPython|InArrow", plan))


def test_disease_counts_reads_one_column_and_aggregates_before_join(spark, small_dir):
    plan = get_query_plan(reports.disease_counts(spark, small_dir))
    assert "ReadSchema: struct<disease_id:bigint>" in plan
    assert plan.index("partial_count(1)") < plan.index("Join type")


def test_nested_fields_are_pruned(spark, small_dir):
    plan = get_query_plan(analyses.disease_prevalence_by_country(spark, small_dir))
    assert "address:struct<country:string>" in plan and "postcode" not in plan


def test_sample_limit_is_applied_before_shuffle(spark, small_dir):
    assert "20, Partial" in get_query_plan(
        analyses.disease_patient_samples(spark, small_dir)
    )


def test_filter_does_not_duplicate_json_parsing(spark, small_dir):
    filtered_df = users.extract_valid_users(
        users.read_screened(spark, small_dir)
    ).filter("email like 'a%'")
    assert get_query_plan(filtered_df).count("from_json") == 1


def test_request_filters_are_pushed_down_through_parsing(spark, small_dir):
    country_df = cities.read_validated_responses(spark, small_dir).filter(
        "requested = 'PT'"
    )
    assert "EqualTo(country,PT)" in get_query_plan(country_df)
    day_df = filter_by_days(
        users.read_screened(spark, small_dir), "fetched_at", [date(2020, 1, 5)]
    )
    assert "LessThan(fetched_at,2020-01-06T00:00)" in get_query_plan(day_df)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.disease_counts_incremental, "patient_disease"),
        (user_loads.user_ingest_staged, "user_responses"),
        (city_loads.city_table_refresh, "city_responses"),
    ],
)
def test_rerun_does_not_scan_processed_files(
    spark, small_dir, out, written_plans, job, table
):
    scan_pattern = re.compile(
        rf"Scan parquet *\n(?:.+\n)*?Location: .*{table}\.parquet"
    )
    job(spark, small_dir, out)
    assert any(map(scan_pattern.search, written_plans))
    written_plans.clear()
    job(spark, small_dir, out)
    assert not any(map(scan_pattern.search, written_plans))
