"""Tests that each job matches its SQL spec on typical, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from macrofolio import settings
from macrofolio.jobs import JOBS
from macrofolio.specs import spec_files
from tests.support import assert_matches_spec, write_source

# The messy case simulates large inputs: most keys are treated as hot and broadcasting is disabled.
SESSION_CONFIGS = {
    "typical": {},
    "messy": {
        settings.ROWS_PER_TASK: 20,
        settings.BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_source, messy_source, tmp_path_factory):
    """Yield a future for each selected test case, keyed by ``(job, tables)``.

    Cases run concurrently because query planning for a small job uses only one core.
    """
    empty_source = write_source(tmp_path_factory.mktemp("empty"))
    sources = {"typical": small_source, "messy": messy_source, "empty": empty_source}

    def compare_to_spec(job: str, tables: str) -> None:
        session = spark.newSession()
        for key, value in SESSION_CONFIGS[tables].items():
            session.conf.set(key, value)
        assert_matches_spec(JOBS[job](session, sources[tables]), sources[tables], job)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(compare_to_spec, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if name in spec_files()])
@pytest.mark.parametrize("tables", SESSION_CONFIGS)
def test_job_output_matches_sql_spec(comparisons, job, tables):
    comparisons[job, tables].result()
