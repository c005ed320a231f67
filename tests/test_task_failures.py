"""Test that job results are unchanged when each input task fails once after emitting its rows."""

import pytest
from pyspark import TaskContext

from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.quantiles import exact_quantiles
from spendscape.operators.sampling import sample_per_group
from spendscape.operators.statistics import correlate_features
from spendscape.plans.ingest import store_complete_rows
from spendscape.plans.validation import run_holdout
from tests.support import assert_same_rows

MEASURES = ["balance", "purchases", "tenure"]

JOBS = {
    "cleaning": store_complete_rows,
    "holdout": lambda df, workspace: run_holdout(df, "gmm", workspace),
    "ranks": lambda df, _: correlate_features(filter_usable_rows(df), MEASURES),
    "quantiles": lambda df, _: exact_quantiles(df, MEASURES, {"median": 0.5}),
    "sample": lambda df, _: sample_per_group(df.select(*MEASURES), ["tenure"], 3),
}


def with_task_failures(df, attempts):
    """Wrap ``df`` so each task fails its first ``attempts`` tries after emitting all its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < attempts:
            raise RuntimeError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_task_retries_do_not_change_results(awkward, workspace, job):
    holders = awkward.table("card_holders")
    expected = job(with_task_failures(holders, attempts=0), workspace).toArrow()
    expected_counts = workspace.reported("row_counts")

    assert_same_rows(job(with_task_failures(holders, attempts=1), workspace), expected)
    assert workspace.reported("row_counts") == expected_counts
