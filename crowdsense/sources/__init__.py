"""Readers and writers: topics (as Kafka or as folders of Kafka-shaped rows),
the JSON archive, and the date-partitioned points store."""
