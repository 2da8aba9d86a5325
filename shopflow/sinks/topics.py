"""Publishing (key, value) messages to a topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Producer settings for reliable publishing: wait for all in-sync replicas, idempotent producer,
# 3 retries and at most 3 unacknowledged requests per connection. Delivery is at least once:
# a retried task may send a message again, so readers de-duplicate by order id.
RELIABLE_PRODUCER = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "3",
}


def publish(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
    sink_format: str = "kafka",
) -> None:
    """Send rows of (key, value) text to ``topic``. Equal keys go to the same partition; a NULL
    key lets the producer spread messages. Send errors fail the job."""
    writer = (
        messages.select("key", "value")
        .write.format(sink_format)
        .mode("append")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for key, value in {**RELIABLE_PRODUCER, **(options or {})}.items():
        writer = writer.option(key, value)
    writer.save()
