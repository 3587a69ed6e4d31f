"""Audits of the stored API responses: windows that were never fetched, and fields that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.operators.sequence import sequenced
from qalake.sources.api import RECORDS

_ITEM_TIMES = T.StructType(
    [T.StructField("items", T.ArrayType(T.StructType([T.StructField("creation_date", T.LongType())])))]
)

# The JSON type that each declared column type takes.
JSON_TYPES = {"bigint": "integer", "string": "string", "boolean": "boolean", "array": "array", "struct": "object"}


def extraction_gap_windows(classified: DataFrame) -> DataFrame:
    """Windows between the newest post of all earlier pages and the oldest post of the next page.

    Each page holds the newest posts at its fetch, so posts created inside such a window may never have
    been fetched. Pages are followed in order of fetching, per endpoint.
    """
    times = F.from_json("body", _ITEM_TIMES)["items"]["creation_date"]
    pages = classified.where(F.col("outcome") == "ok").select(
        "endpoint", "page_id", "fetched_at", F.array_min(times).alias("oldest"), F.array_max(times).alias("newest")
    ).where(F.col("newest").isNotNull())
    # array_min skips nulls, so both ends are known where one is.
    followed = sequenced(
        pages, ["endpoint"], [F.col("fetched_at").asc(), F.col("page_id").asc()],
        running={"reached": ("max", "newest", False)},
    )
    return followed.where(F.col("oldest") > F.col("reached")).select(
        "endpoint", "page_id", F.timestamp_seconds("reached").alias("gap_from"),
        F.timestamp_seconds("oldest").alias("gap_to"), (F.col("oldest") - F.col("reached")).alias("gap_seconds"),
    )


def _declared_fields(endpoint: str) -> list[tuple[str, str, str]]:
    """(endpoint, field, JSON type) for every declared field, owner fields as owner.<name>."""
    record = RECORDS[endpoint]
    owner = record["owner"].dataType
    named = [(f.name, f.dataType) for f in record.fields] + [(f"owner.{f.name}", f.dataType) for f in owner.fields]
    return [(endpoint, name, JSON_TYPES[kind.typeName() if kind.typeName() != "long" else "bigint"])
            for name, kind in named]


def api_schema_drift(classified: DataFrame) -> DataFrame:
    """Every field and JSON type seen in stored records, how often and when, and whether it is declared.

    Records are read as variants, which keep the type of each value whatever the declared schema says.
    """
    fields_of = "map_entries(try_cast({} AS map<string, variant>))"
    pages = classified.where((F.col("status") == 200) & (F.col("outcome") != "corrupt"))
    items = pages.select(
        "endpoint", "fetched_at",
        F.explode(F.expr("try_cast(try_variant_get(try_parse_json(body), '$.items') AS array<variant>)")).alias("item"),
    )
    top = items.select("endpoint", "fetched_at", F.explode(F.expr(fields_of.format("item"))).alias("f")).select(
        "endpoint", "fetched_at", F.col("f.key").alias("field"), F.col("f.value").alias("value")
    )
    owner = top.where(F.col("field") == "owner").select(
        "endpoint", "fetched_at", F.explode(F.expr(fields_of.format("value"))).alias("f")
    ).select("endpoint", "fetched_at", F.concat(F.lit("owner."), "f.key").alias("field"), F.col("f.value").alias("value"))
    kind = F.schema_of_variant("value")
    json_type = (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
        # Integers beyond 64 bits are kept as decimals without a fraction.
        .when((kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer").otherwise("decimal")
    )
    seen = top.unionByName(owner).groupBy("endpoint", "field", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    known = classified.sparkSession.createDataFrame(
        [row for endpoint in RECORDS for row in _declared_fields(endpoint)],
        "endpoint string, field string, declared_type string",
    )
    return seen.join(known, ["endpoint", "field"], "left").select(
        "endpoint", "field", "json_type", "records", "first_seen", "last_seen",
        (F.col("declared_type").isNotNull()
         & ((F.col("json_type") == "null") | (F.col("json_type") == F.col("declared_type")))).alias("declared"),
    ).withColumn("declared", F.coalesce("declared", F.lit(False)))
