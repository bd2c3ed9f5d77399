"""Reading film deliveries sent as JSON, one object a line, whose fields change over time.

Each object is read as it is, without a schema. The declared columns are taken from it in
whatever form they come, and all other fields are kept under their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import LIST_DELIMITER

OTHER_FIELDS = "other_fields"


def _value(name: str, dtype: str) -> Column:
    """A field as its declared type: a list as joined text, a number or date also where it came as text."""
    path = f"$['{name}']"
    items = F.try_variant_get("_object", path, "array<string>")
    text = F.coalesce(F.array_join(items, LIST_DELIMITER), F.try_variant_get("_object", path, "string"))
    return text if dtype == "string" else text.try_cast(dtype)


def read_feed_json(spark: SparkSession, path: str | Sequence[str], schema: StructType) -> DataFrame:
    """The columns of ``schema``, and ``other_fields``: a map of each object's further fields.

    A missing field is null, and so is a value that doesn't parse as its type. Further fields
    that hold lists or objects are kept as JSON text. A line that isn't a JSON object is left out.
    """
    lines = spark.read.text(path if isinstance(path, str) else list(path))
    objects = lines.select(F.try_parse_json("value").alias("_object"), F.from_json("value", "map<string, string>").alias("_fields"))
    known = F.array(*(F.lit(field.name) for field in schema))
    others = F.map_filter("_fields", lambda name, value: ~F.array_contains(known, name) & value.isNotNull())
    columns = [_value(field.name, field.dataType.simpleString()).alias(field.name) for field in schema]
    return objects.filter("_object IS NOT NULL AND _fields IS NOT NULL").select(*columns, others.alias(OTHER_FIELDS))
