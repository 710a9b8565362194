"""Semi-structured business profiles.

Profile documents are parsed into Spark's VARIANT type once, so each field's
JSON type is known exactly (a code string versus an ``{"code", "label"}``
object, an integer versus a numeric string) without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import is_json_object


def parse_doc(col: Column | str) -> Column:
    """The JSON document as a VARIANT, NULL when it is not one JSON object."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(is_json_object(text), F.try_parse_json(text))


def is_object(variant: Column) -> Column:
    return F.schema_of_variant(variant).startswith("OBJECT")


def _type(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def industry_code(v: Column) -> Column:
    """``industry.code`` when industry is an object, the value itself when a string."""
    t = _type(v, "$.industry")
    return (F.when(t.startswith("OBJECT"), F.try_variant_get(v, "$.industry.code", "string"))
            .when(t == "STRING", F.try_variant_get(v, "$.industry", "string")))


def employees(v: Column) -> Column:
    """An integer, or a string of decimal digits, as bigint; otherwise NULL."""
    t = _type(v, "$.employees")
    text = F.try_variant_get(v, "$.employees", "string")
    return (F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$.employees", "bigint"))
            .when((t == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint")))


def credit_limit(v: Column) -> Column:
    """A number or decimal string, as decimal(18,2) rounded half away from zero."""
    t = _type(v, "$.credit_limit_usd")
    text = F.try_variant_get(v, "$.credit_limit_usd", "string")
    numeric = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return (F.when(numeric, F.try_variant_get(v, "$.credit_limit_usd", "decimal(18,2)"))
            .when((t == "STRING") & text.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"),
                  F.trim(text).try_cast("decimal(18,2)")))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """The latest parseable profile per customer, with its fields extracted.

    Latest = largest ``received_at``, ties to the larger ``record_id``;
    documents that are not JSON objects are skipped. ``max_by`` is a
    map-side combinable aggregate, so a business with many versions does
    not concentrate in one task.
    """
    ok = profiles.where(F.col("customer_id").isNotNull() & is_object(parse_doc("doc")))
    latest = (ok.groupBy("customer_id")
              .agg(F.max_by(F.struct("record_id", "received_at", "doc"),
                            F.struct("received_at", "record_id")).alias("p"))
              .select("customer_id", "p.record_id", "p.received_at", parse_doc("p.doc").alias("v")))
    v = F.col("v")
    return latest.select(
        "customer_id", "record_id", "received_at",
        F.try_variant_get(v, "$.legal_name", "string").alias("legal_name"),
        F.try_variant_get(v, "$.country", "string").alias("country"),
        industry_code(v).alias("industry_code"),
        employees(v).alias("employees"),
        credit_limit(v).alias("credit_limit_usd"),
        F.try_variant_get(v, "$.risk_flags", "array<string>").alias("risk_flags"),
    )
