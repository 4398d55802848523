"""Batch jobs over the position topic's messages and the position history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundtrack.operators import messages as msg
from groundtrack.session import fresh_dir, use_utc
from groundtrack.sources import tables, topics


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_messages(spark, tables_dir)


def message_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.message_decode(_messages(spark, tables_dir))


def message_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.message_rejects(_messages(spark, tables_dir))


def message_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return msg.message_encode(tables.read_positions(spark, tables_dir))


def positions_publish_job(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish one message per stored position to the topic (a text-file
    topic folder here; ``topics.publish_kafka`` on a cluster with a broker)
    and return the published messages."""
    use_utc(spark)
    topic_dir = topic_dir or fresh_dir(spark, "topic")
    topics.write_messages(msg.message_encode(tables.read_positions(spark, tables_dir)), topic_dir)
    return topics.read_message_text(spark, topic_dir)
