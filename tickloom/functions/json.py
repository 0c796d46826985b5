"""JSON helpers: texts that must be one whole object, and Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def variant_kind(v: Column) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, ... or VOID."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def variant_text(v: Column) -> Column:
    """The text of a variant holding a JSON string, else null."""
    return F.when(variant_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def utf8(c) -> Column:
    """Binary column decoded as UTF-8 text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


# A parser stops at the end of the first value and overlooks what follows. So a text is
# parsed as the first item of an array whose second item holds a hash of the text: only if the
# text is exactly one value do two items come out, the second with that hash.


def _sealed(text: Column) -> tuple[Column, Column]:
    seal = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(',{"seal":"'), seal, F.lit('"}]')), seal


def parse_object(text: Column, ddl: str) -> Column:
    """``text`` parsed as one JSON object of type ``ddl``: a map of texts, or a struct with the field ``seal string``.

    Null if the text is not exactly one JSON object.
    """
    listed, seal = _sealed(text)
    items = F.from_json(listed, f"array<{ddl}>", {"allowNonNumericNumbers": "false"})
    return F.when((F.size(items) == 2) & (F.get(items, F.lit(1))["seal"] == seal), F.get(items, F.lit(0)))


def with_variant(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with the column ``text`` as the variant ``out``; null if it is not exactly one JSON value.

    Exploding single items keeps later filters above the parser, which would otherwise run
    again for each expression that reads its result.
    """
    listed, seal = _sealed(F.col(text))
    whole = (F.try_variant_get("_items", "$[1].seal", "string") == seal) & F.try_variant_get("_items", "$[2]", "variant").isNull()
    items = df.withColumn("_items", F.explode(F.array(F.try_parse_json(listed))))
    value = F.when(whole, F.try_variant_get("_items", "$[0]", "variant"))
    return items.withColumn(out, F.explode(F.array(value))).drop("_items")
