"""Tests that operator results are unchanged when every Arrow task fails on its first attempt."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import TaskContext

import corpus_pipeline
from eventferry.llm import plans
from tests.support import assert_same_rows

# The pipeline, plus the operators it does not use.
PLANS = [
    corpus_pipeline.run,
    plans.personal_data_spans,
    plans.language_model_scores,
    plans.archived_pages,
    plans.quality_verdicts,
    plans.byte_token_digests,
]


def test_task_retries_do_not_change_results(spark, captured_dir, monkeypatch, tmp_path):
    dataframe_cls = type(spark.range(0))
    failure_marker = tmp_path / "a-task-died"
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise ConnectionError("executor lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    def run_plans():
        with ThreadPoolExecutor(len(PLANS)) as pool:
            return list(
                pool.map(lambda plan: plan(spark, captured_dir).toArrow(), PLANS)
            )

    baseline_results = run_plans()
    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    for actual, expected in zip(run_plans(), baseline_results, strict=True):
        assert_same_rows(actual, expected)
    assert failure_marker.exists()
