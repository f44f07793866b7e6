"""Check corpus job query plans for scalability properties that results alone cannot verify."""

import re

import pytest

from loadwright.llm import queries
from loadwright.llm.fingerprints import fingerprint_documents
from loadwright.sources.datasets import table_scan
from tests.support import get_query_plan


def fingerprints(spark, data_dir):
    return fingerprint_documents(table_scan(spark, data_dir, "documents"))


@pytest.mark.parametrize(
    "job",
    [
        queries.url_verdicts,
        queries.personal_data_spans,
        queries.source_mix,
        fingerprints,
    ],
)
def test_native_jobs_avoid_python_udfs_cross_joins_and_global_windows(
    spark, small_dir, written_plans, job
):
    result = job(spark, small_dir)
    for plan in [*written_plans, get_query_plan(result)]:
        assert not re.search(
            "Python|InArrow|InPandas|ExistingRDD|Cartesian|NestedLoop", plan
        )
        assert not ("Window" in plan and "SinglePartition" in plan)


@pytest.mark.parametrize("job", [queries.document_languages, fingerprints])
def test_per_document_jobs_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_query_plan(job(spark, small_dir))
