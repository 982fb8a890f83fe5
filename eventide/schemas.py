"""Declared schemas of the raw tables and of the records the jobs produce.

Nothing is inferred from data. Timestamp columns are declared as TIMESTAMP:
stored zone-less values are read as UTC instants, so every computation on
them is independent of the session time zone.
"""

from pyspark.sql import types as T

_L, _I, _S, _TS, _B = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BinaryType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Behaviour record: ts is epoch seconds.
BEHAVIOR = _struct(("user_id", _L), ("item_id", _L), ("category_id", _I),
                   ("behavior", _S), ("ts", _L))

# Kafka-shaped message, as Spark's Kafka source delivers it.
MESSAGE = _struct(("topic", _S), ("partition", _I), ("offset", _L),
                  ("timestamp", _TS), ("key", _B), ("value", _B))

# A line of text with its arrival position and arrival time.
LINE = _struct(("line_id", _L), ("received_at", _TS), ("value", _S))

# A comma-separated roster line with its arrival counter and time.
ROSTER_LINE = _struct(("seq", _L), ("arrived_at", _TS), ("line", _S))

GRADE = _struct(("name", _S), ("grade", _I), ("ts", _TS))
SALARY = _struct(("name", _S), ("salary", _I), ("ts", _TS))
TRAFFIC_HOURLY = _struct(("dt", _S), ("pv", _L), ("uv", _L))

EVENTS = _struct(("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
                 ("value", T.DoubleType()), ("props", _S))
DOCUMENTS = _struct(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L))

# Parsed access-log event: event_time is epoch milliseconds.
LOG_EVENT = _struct(("line_id", _L), ("ip", _S), ("event_time", _L), ("time_zone", _S),
                    ("type", _S), ("url", _S))

TABLES = {
    "user_behavior": BEHAVIOR,
    "behavior_messages": MESSAGE,
    "access_lines": LINE,
    "word_lines": LINE,
    "student_lines": ROSTER_LINE,
    "score_lines": ROSTER_LINE,
    "grade_feed": GRADE,
    "salary_feed": SALARY,
    "traffic_hourly": TRAFFIC_HOURLY,
    "events": EVENTS,
    "documents": DOCUMENTS,
}
