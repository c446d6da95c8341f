"""What the loss of an executor does to a job: its tasks run again, and its shuffle files must be made anew.

The operators that shuffle texts or write files of their own must then give just what an undisturbed run gives.
"""

from pyspark import TaskContext
from pyspark.sql import GroupedData

from tests.support.compare import assert_same_rows
from tiffin.llm import queries
from tiffin.session import map_concurrently

QUERIES = (
    queries.exact_copies,
    queries.token_store_round_trip,
    queries.shuffled_shards,
    queries.near_copies,
    queries.packed_sequences,
    queries.warc_round_trip,
)


def inject_first_attempt_failures(spark, monkeypatch, obituaries):
    """Every Arrow task with a result dies once, after all its work, and leaves a file in `obituaries`."""
    frame = type(spark.range(0))
    map_in_arrow = frame.mapInArrow

    def die_at_the_end(batches):
        rows, task = 0, TaskContext.get()
        for batch in batches:
            rows += len(batch)
            yield batch
        if rows and task.attemptNumber() == 0:
            (
                obituaries / f"{task.getLocalProperty('query')}.{task.taskAttemptId()}"
            ).touch()
            raise ConnectionError("This failure is made up for the test")

    def dying(step):
        def apply(*arguments):
            rows = step(*arguments)
            return map_in_arrow(rows, die_at_the_end, rows.schema)

        return apply

    monkeypatch.setattr(frame, "mapInArrow", dying(map_in_arrow))
    monkeypatch.setattr(GroupedData, "applyInArrow", dying(GroupedData.applyInArrow))


def invalidate_shuffle_outputs(spark):
    environment = spark._jsc.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())


def test_results_survive_lost_shuffle_files_and_tasks(
    spark, odd_dir, monkeypatch, tmp_path
):
    def run(query):
        spark.sparkContext.setLocalProperty("query", query.__name__)
        result = query(spark, odd_dir)
        return result, result.collect()

    undisturbed = map_concurrently(spark, run, QUERIES)

    invalidate_shuffle_outputs(spark)
    map_concurrently(spark, lambda both: assert_same_rows(*both), undisturbed)

    inject_first_attempt_failures(spark, monkeypatch, tmp_path)
    for (_, rows), (_, expected) in zip(
        map_concurrently(spark, run, QUERIES), undisturbed
    ):
        assert_same_rows(rows, expected)
    assert {obituary.stem for obituary in tmp_path.iterdir()} == {
        query.__name__ for query in QUERIES
    }
