"""Writers: delimited files, idempotent micro-batch tables, keyed upserts, Kafka, JDBC."""
