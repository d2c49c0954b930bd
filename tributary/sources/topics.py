"""Topics: publish messages to a topic log and read topics as streams.

In production the change topics live in Kafka and are read with Spark's
Kafka source (``startingOffsets``, ``maxOffsetsPerTrigger``). Offline, a
topic log is a folder with one sub-folder per topic (``topic=<name>``) of
Parquet files holding raw records (partition, offset, timestamp, key,
value) and is read with the file stream source (``maxFilesPerTrigger``).
Both give the same raw-record shape, so everything downstream is the same
plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import ordered
from tributary.schemas import RAW_SCHEMA
from tributary.sinks.versions import path_exists

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Width of the ordered blocks used to number offsets; see operators.ordered.
OFFSET_BUCKET_ROWS = 1 << 16


def assign_positions(messages: DataFrame, order: list[Column], bucket: Column, partitions: int) -> DataFrame:
    """Give each message a partition and an offset, as a producer would.

    The partition is a hash of the message key, so a key's messages stay in
    one partition and keep their order. Offsets count 0, 1, … per
    (topic, partition) in ``order``; ``bucket`` is a coarse value that never
    decreases along ``order``, so numbering runs in parallel per bucket
    rather than in one task per partition.
    """
    placed = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = ordered.sequence_numbers(placed, ["topic", "partition"], order, bucket, "_seq")
    return numbered.withColumn("offset", (F.col("_seq") - 1).cast("long")).drop("_seq")


def publish(
    messages: DataFrame,
    log_dir: str,
    order: list[Column],
    bucket: Column,
    partitions: int = 6,
    timestamp: Column | None = None,
    records_per_file: int = 1000,
) -> None:
    """Append messages (topic, key, value) to a file topic log.

    Offsets continue after the highest one stored in each topic partition.

    ``timestamp`` is the record time (the write time by default). Each file
    holds at most ``records_per_file`` records, so a stream that takes one
    file per trigger writes at most that many rows per micro-batch.
    """
    positioned = assign_positions(messages, order, bucket, partitions)
    if path_exists(messages.sparkSession, log_dir):
        stored = read_log(messages.sparkSession, log_dir).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
        positioned = positioned.join(stored, ["topic", "partition"], "left").withColumn(
            "offset", F.col("offset") + F.coalesce("_next", F.lit(0))
        )
    stamped = positioned.withColumn("timestamp", timestamp if timestamp is not None else F.current_timestamp())
    write_log(stamped.select(*RAW_COLUMNS), log_dir, ["partition", "offset"], records_per_file)


def publish_to_kafka(messages: DataFrame, kafka_servers: str) -> None:
    """Send messages (topic, key, value) to the topics of a Kafka cluster.

    The broker assigns offsets; a key's messages go to one partition. Needs the
    Spark Kafka connector on the classpath.
    """
    messages.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()


def write_log(records: DataFrame, log_dir: str, order: list[str], records_per_file: int = 1000) -> None:
    """Append raw records to a file topic log, one folder per topic, in
    ``order`` within each topic and at most ``records_per_file`` per file."""
    (
        records.repartitionByRange("topic", *order)
        .sortWithinPartitions("topic", *order)
        .write.mode("append")
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy("topic")
        .parquet(log_dir)
    )


def mirror_records(records: DataFrame, log_dir: str, records_per_file: int = 1000) -> None:
    """Copy raw records, as delivered, into a file topic log.

    Records keep their order of delivery within each topic (their row
    position in the source files); redelivered copies stay, as a consumer
    would see them again.
    """
    ordered_records = records.select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                                     F.col("_metadata.row_index").alias("_row"))
    (
        ordered_records.repartitionByRange("topic", "_file", "_row")
        .sortWithinPartitions("topic", "_file", "_row")
        .drop("_file", "_row")
        .write.mode("append")
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy("topic")
        .parquet(log_dir)
    )


# Records that a trigger takes for each core, a few seconds of decoding.
RECORDS_PER_CORE = 32_000
# A log has about this many files for each core before its files grow.
FILES_PER_CORE = 16


def records_per_log_file(records: DataFrame, least: int = 1000) -> int:
    """Records for each file of a log that holds ``records``.

    Opening and listing thousands of small files takes longer than reading them, so a larger
    log has larger files: from ``least`` records up to half of what a core takes in one trigger.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    return max(least, min(RECORDS_PER_CORE // 2, records.count() // (FILES_PER_CORE * cores)))


def files_for_cores(spark: SparkSession, records_per_file: int = 1000) -> int:
    """Log files for one trigger, so that a larger cluster drains a topic in fewer micro-batches."""
    return max(1, RECORDS_PER_CORE // records_per_file) * spark.sparkContext.defaultParallelism


def topic_dir(log_dir: str, topic: str) -> str:
    return f"{log_dir.rstrip('/')}/topic={topic}"


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """A file topic log as a batch DataFrame of raw records."""
    return spark.read.schema(RAW_SCHEMA).parquet(log_dir).select(*RAW_COLUMNS)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if missing, so a topic with no records yet can be streamed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def topic_stream(
    spark: SparkSession,
    topic: str,
    log_dir: str | None = None,
    earliest: bool = True,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
    max_offsets_per_trigger: int | None = None,
    start_time: Column | None = None,
) -> DataFrame:
    """Stream the raw records of one topic.

    With ``kafka_servers`` the topic is read from Kafka, from the oldest
    offset when ``earliest`` else from the newest. Otherwise it is read
    from the file topic log in ``log_dir``; there, starting at the newest
    record means keeping only records stamped after ``start_time`` (by
    default the time the stream is defined, fixed for all micro-batches).
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest" if earliest else "latest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        raw = reader.load()
        return raw.select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    if log_dir is None:
        raise ValueError("either kafka_servers or log_dir is required")
    stored = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "topic"])
    reader = spark.readStream.schema(stored)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = topic_dir(log_dir, topic)
    ensure_folder(spark, folder)
    records = reader.parquet(folder).select(F.lit(topic).alias("topic"), *[f.name for f in stored.fields])
    if not earliest:
        start = start_time if start_time is not None else F.lit(dt.datetime.now(dt.timezone.utc))
        records = records.filter(F.col("timestamp") > start)
    return records
