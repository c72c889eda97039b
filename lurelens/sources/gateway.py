"""Readers for the capture endpoint's gateway events. One schema covers both the old and new payload formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lurelens.sources.tables import Paths, as_list, is_parquet, read_for_parsing

EVENT_SCHEMA = """
    event_id bigint, received_at timestamp, http_method string, event_path string, raw_path string,
    headers map<string,string>, query_string_parameters map<string,string>, query_fallback map<string,string>,
    body string, is_base64_encoded boolean,
    request_context struct<http:struct<method:string,source_ip:string>,identity:struct<source_ip:string>>"""

# The same fields in the same order as EVENT_SCHEMA, using the gateway's JSON field names.
EVENT_JSON_SCHEMA = """
    event_id bigint, received_at timestamp, httpMethod string, path string, rawPath string,
    headers map<string,string>, queryStringParameters map<string,string>, query map<string,string>,
    body string, isBase64Encoded boolean,
    requestContext struct<http:struct<method:string,sourceIp:string>,identity:struct<sourceIp:string>>"""


def events_from_json(raw_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame from ``EVENT_JSON_SCHEMA`` to ``EVENT_SCHEMA``.

    Rows with a null ``event_id`` or ``received_at`` are dropped.
    """
    fields = StructType.fromDDL(EVENT_SCHEMA).fields
    renamed_cols = [
        F.col(name).cast(field.dataType).alias(field.name)
        for name, field in zip(raw_df.columns, fields)
    ]
    return raw_df.select(*renamed_cols).filter(
        "event_id IS NOT NULL AND received_at IS NOT NULL"
    )


def read_gateway_events(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read gateway events from Parquet tables or JSON Lines files into ``EVENT_SCHEMA``."""
    if is_parquet(paths):
        return read_for_parsing(spark, paths, EVENT_SCHEMA)
    return events_from_json(
        spark.read.option("timeZone", "UTC").json(as_list(paths), EVENT_JSON_SCHEMA)
    )
