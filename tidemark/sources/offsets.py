"""A landed topic log read as a stream in the order of its offsets.

The stream's position is the next offset of every topic partition, kept in the query's checkpoint.
Each micro-batch takes the following offsets of all partitions; only these ranges travel through
the stream, and Spark reads the records themselves from the log with the ranges as scan filters.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidemark.session import ship_by_value

ship_by_value(__name__)

RANGES = "topic string, partition int, start long, end long"


class OffsetRanges(DataSource):
    """Ranges of offsets up to known ends: ``ends`` (JSON, topic to partition to end) and ``records``, the most per partition and batch."""

    @classmethod
    def name(cls) -> str:
        return "offset_ranges"

    def schema(self) -> str:
        return RANGES

    def streamReader(self, schema) -> DataSourceStreamReader:
        return OffsetRangeReader(json.loads(self.options["ends"]), int(self.options["records"]))


class OffsetRangeReader(DataSourceStreamReader):
    def __init__(self, ends: dict[str, dict[str, int]], records: int):
        self.ends, self.records, self.reached = ends, records, {}

    def initialOffset(self) -> dict:
        return {topic: {partition: 0 for partition in ends} for topic, ends in self.ends.items()}

    def latestOffset(self) -> dict:
        """One batch further than what was planned last, partitions that end sooner waiting there."""
        known = {topic: dict(own) for topic, own in self.reached.items()}
        for topic, ends in self.ends.items():
            own = known.setdefault(topic, {})
            for partition, end in ends.items():
                at = own.get(partition, 0)
                own[partition] = max(at, min(at + self.records, end))
        return known

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # after a restart this is called with the saved position as both ends
        self.reached = end
        ranges = [
            (topic, int(partition), start.get(topic, {}).get(partition, 0), last)
            for topic, own in end.items()
            for partition, last in own.items()
            if last > start.get(topic, {}).get(partition, 0)
        ]
        return [InputPartition(ranges)] if ranges else []

    def read(self, partition: InputPartition):
        yield from partition.value


def offset_stream(spark: SparkSession, log: DataFrame, records: int) -> DataFrame:
    """The offset ranges of a landed log as a stream, up to ``records`` offsets per partition and batch.

    It ends with what the log holds now; a later query on the same checkpoint goes on from there.
    """
    ends: dict[str, dict[str, int]] = {}
    for r in log.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("end")).collect():
        ends.setdefault(r["topic"], {})[str(r["kafka_partition"])] = r["end"]
    spark.dataSource.register(OffsetRanges)
    return spark.readStream.format("offset_ranges").option("ends", json.dumps(ends)).option("records", records).load()


def records_of(log: DataFrame, step: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands the records of a batch's offset ranges to ``step``."""

    def run(ranges: DataFrame, batch_id: int) -> None:
        # one range per topic partition
        wanted = [
            (F.col("topic") == r["topic"]) & (F.col("kafka_partition") == r["partition"])
            & (F.col("kafka_offset") >= r["start"]) & (F.col("kafka_offset") < r["end"])
            for r in ranges.collect()
        ]
        step(log.where(reduce(lambda a, b: a | b, wanted, F.lit(False))), batch_id)

    return run
