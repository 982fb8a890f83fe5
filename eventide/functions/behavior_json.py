"""JSON codec for behaviour records carried in message values.

Decoding rules, applied per message:

- the value, read as UTF-8, must be one JSON object;
- names are case-sensitive; each field is read under its snake_case name, or,
  only when that name is absent, its camelCase name;
- user_id, item_id and ts must be JSON integers, or JSON strings of an optional
  minus sign and digits, within BIGINT;
- behavior must be a JSON string and is kept exactly;
- category_id may be absent or null (giving null), else follows the integer
  rule within INT;
- extra fields are ignored; any other breach rejects the message.

The value is parsed once into a VARIANT, whose per-field type lets the rules
tell an integer from a decimal, a string from a number, and a missing field
from a JSON null, all in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions import bind_once
from eventide.functions.parsing import INTEGER_TEXT

# Field names: snake_case first, then the camelCase spelling accepted in its place.
FIELD_NAMES = {
    "user_id": ("user_id", "userId"),
    "item_id": ("item_id", "itemId"),
    "category_id": ("category_id", "categoryId"),
    "behavior": ("behavior", None),
    "ts": ("ts", None),
}

_INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _pick(v: Column, field: str) -> Column:
    snake, camel = FIELD_NAMES[field]
    first = _field(v, snake)
    if camel is None:
        return first
    return F.when(first.isNotNull(), first).otherwise(_field(v, camel))


def _integer(fv: Column, target: str) -> Column:
    """Integer value of a variant field under the integer rule, or null on breach."""
    vtype = F.schema_of_variant(fv)
    as_number = F.when(vtype.isin(*_INTEGER_VARIANT_TYPES), F.try_variant_get(fv, "$", target))
    text = F.try_variant_get(fv, "$", "string")
    as_text = F.when((vtype == F.lit("STRING")) & text.rlike(INTEGER_TEXT), text.try_cast(target))
    return F.coalesce(as_number, as_text)


def decode_behavior(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_ok`` and the five behaviour fields decoded from ``value_col``.

    ``value_col`` may be BINARY (UTF-8) or STRING.
    """
    # A repeated name keeps its last value, whatever the session's settings were.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(value_col).cast("string")
    # Parsers stop at the end of the first value. In a list before a hash of the
    # text, the text must be exactly one value for the hash to come second and last.
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    df = bind_once(messages, "_l", listed)
    alone = (F.try_variant_get("_l", "$[1]", "long") == mark) & F.variant_get("_l", "$[2]", "variant").isNull()
    df = bind_once(df, "_v", F.when(alone, F.variant_get("_l", "$[0]", "variant"))).drop("_l")
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    uid, iid, cat, beh, ts = (_pick(v, f) for f in ("user_id", "item_id", "category_id", "behavior", "ts"))
    cat_type = F.schema_of_variant(cat)
    cat_absent = cat.isNull() | F.is_variant_null(cat)
    df = df.select(
        "*",
        _integer(uid, "long").alias("user_id"),
        _integer(iid, "long").alias("item_id"),
        F.when(cat_absent, F.lit(None).cast("int")).otherwise(_integer(cat, "int")).alias("category_id"),
        F.when(F.schema_of_variant(beh) == F.lit("STRING"), F.try_variant_get(beh, "$", "string")).alias("behavior"),
        _integer(ts, "long").alias("ts"),
        cat_absent.alias("_cat_absent"),
        cat_type.alias("_cat_type"),
    )
    ok = (is_object & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("behavior").isNotNull() & F.col("ts").isNotNull()
          & (F.col("_cat_absent") | F.col("category_id").isNotNull()))
    return df.withColumn("_ok", F.coalesce(ok, F.lit(False))).drop("_v", "_cat_absent", "_cat_type")


BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def encode_snake_json(df: DataFrame) -> Column:
    """Compact snake_case JSON of the behaviour fields; null fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in BEHAVIOR_FIELDS]))


def encode_behavior_exact(user_id="user_id", item_id="item_id", category_id="category_id",
                          behavior="behavior", ts="ts") -> Column:
    """Exact text '{"user_id":U,"item_id":I,"category_id":C,"behavior":"B","ts":T}'.

    Fields keep that order with no spaces; a null category_id or behavior is
    left out; B is escaped as a JSON string with non-ASCII characters kept.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    def num(name, col):
        return F.concat(F.lit(f'"{name}":'), c(col).cast("string"))

    # to_json of a one-field struct gives {"b":"<escaped>"}; strip to the escaped literal.
    beh_literal = F.regexp_extract(F.to_json(F.struct(c(behavior).alias("b"))), r'^\{"b":(.*)\}$', 1)
    parts = F.array_compact(F.array(
        num("user_id", user_id),
        num("item_id", item_id),
        F.when(c(category_id).isNotNull(), num("category_id", category_id)),
        F.when(c(behavior).isNotNull(), F.concat(F.lit('"behavior":'), beh_literal)),
        num("ts", ts),
    ))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def encode_camel_json() -> Column:
    """JSON with camelCase fields userId, itemId, categoryId, behavior, ts (null fields left out)."""
    return F.to_json(F.struct(
        F.col("user_id").alias("userId"), F.col("item_id").alias("itemId"),
        F.col("category_id").alias("categoryId"), F.col("behavior"), F.col("ts")))
