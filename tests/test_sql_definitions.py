"""Every query expressible in SQL must match its reference SQL definition."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from viewlake import sql_definitions
from viewlake.ingest import queries as ingest
from viewlake.model import queries as model
from viewlake.plans import queries as plans
from viewlake.quality import queries as quality
from viewlake.reports import queries as reports
from viewlake.streaming import queries as streaming

QUERIES = [
    function
    for module in (reports, quality, model, ingest, plans, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and sql_definitions.is_defined(name)
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query on tiny tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    archive_dirs = {
        case["archive"]: request.getfixturevalue(case["archive"])
        for case in selected_cases
    }

    def run_query(query, archive):
        return query(spark.newSession(), archive_dirs[archive]).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["query"], case["archive"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (reports.monthly_media_performance, ["title", "year", "month"]),
    ],
)
def test_ordered_reports_sort_by_code_point_with_nulls_first(
    query, order, spark, awkward_archive
):
    sort_keys = [
        [(row[name] is not None, row[name]) for name in order]
        for row in query(spark, awkward_archive).collect()
    ]
    assert sort_keys == sorted(sort_keys)
