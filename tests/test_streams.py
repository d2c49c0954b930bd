"""Streams drained over the small tables equal the batch jobs, with one
log file per trigger so that many micro-batch boundaries are crossed."""
from tributary.schemas import CHANGE_COLUMNS
from tributary.sources import topics as T


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CHANGE_COLUMNS).collect())


def test_larger_logs_have_larger_files_and_triggers_of_the_same_size(spark):
    cores = spark.sparkContext.defaultParallelism
    enough = T.FILES_PER_CORE * cores
    assert T.records_per_log_file(spark.range(enough), least=10) == 10
    assert T.records_per_log_file(spark.range(50 * enough), least=10) == 50
    assert T.records_per_log_file(spark.range(1_000_000 * enough), least=10) == T.RECORDS_PER_CORE // 2
    assert [T.files_for_cores(spark, n) for n in (1000, 16_000, 100_000)] == [32 * cores, 2 * cores, cores]
