"""Readers: declared-schema tables, files, Kafka-shaped frames and JDBC."""
