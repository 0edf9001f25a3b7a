"""Parsing and validation of scoring requests: JSON objects containing a base64-encoded image file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.features import SILVER_PROFILE
from grainline.operators.joins import split_unique_keys
from grainline.operators.partitioning import repartition_if_small
from grainline.operators.profiles import rejection_reason
from grainline.sources.decoding import decode_first_strip

OK = "ok"
# JSON keys that may contain the image, in order of precedence. The first key present is used, even if its value is null.
IMAGE_KEYS = ("image_base64", "image_bytes")
# By default, the JSON parser rejects long strings, long numbers and deep nesting.
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = _UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def encode_request_body(file_bytes: Column | str) -> Column:
    return F.to_json(F.struct(F.base64(file_bytes).alias(IMAGE_KEYS[0])))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate request bodies by ``request_id``. Rows sharing an ID are duplicates, and only those need a shuffle."""
    unique_df, remaining_df = split_unique_keys(
        requests.select("request_id", "raw_body"), "request_id"
    )
    return unique_df.union(remaining_df.dropDuplicates(["request_id"]))


def _is_json_object(json_col: str) -> Column:
    """Check whether a column contains exactly one strictly valid JSON object.

    Spark's JSON parsers tolerate errors inside the values they extract, so this check extracts none of them. They
    also ignore trailing content after the first value, so the text is wrapped in an array and followed by a sentinel
    element it can't forge. The sentinel is the second element only if the text is a single complete object.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(', {"grainline_seal": "'), sentinel, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped_json, "array<struct<grainline_seal: string>>", _STRICT_JSON_OPTIONS
    )
    return F.exists(
        F.array(elements),
        lambda arr: (F.size(arr) == 2)
        & F.get(arr, 0).isNotNull()
        & (F.get(arr, 1).grainline_seal == sentinel),
    )


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Replace ``raw_body`` with ``status``, ``used_key`` and the decoded ``file_bytes``.

    The status is ``ok``, ``bad_json``, ``missing_key`` or ``bad_base64``; ``file_bytes`` is null unless it is ``ok``.
    Characters outside the base64 alphabet, such as line breaks, are ignored.
    """

    def has_key(key: str) -> Column:
        # Values that a variant can't represent, such as objects with duplicate keys, are parsed as missing.
        return F.col("body")[key].isNotNull() | F.array_contains(
            F.json_object_keys("raw_body"), key
        )

    def parse_body_as(data_type: str) -> Column:
        return F.from_json(
            "raw_body",
            ", ".join(f"{key} {data_type}" for key in IMAGE_KEYS),
            _UNLIMITED_JSON_OPTIONS,
        )

    def get_image_field(parsed_body: Column) -> Column:
        return F.coalesce(
            *(F.when(F.col("used_key") == key, parsed_body[key]) for key in IMAGE_KEYS)
        )

    used_key = F.coalesce(*(F.when(has_key(key), key) for key in IMAGE_KEYS))
    body = parse_body_as("variant")
    variant_value = get_image_field(F.col("body"))
    string_value = get_image_field(parse_body_as("string"))
    payload = F.when(
        F.schema_of_variant(variant_value) == "STRING",
        F.try_variant_get(variant_value, "$", "string"),
    )
    # A string can exceed the variant size limit. Fall back to the string parse unless it looks like another JSON type.
    payload = payload.when(
        variant_value.isNull()
        & ~string_value.rlike(r"^([\[{]|([-+.\deE]++|true|false)$)"),
        string_value,
    )
    is_valid_base64 = (F.octet_length("base64") % 4 == 0) & F.col("base64").rlike(
        "^[^=]*+={0,2}$"
    )
    status = (
        F.when(F.col("body").isNull(), "bad_json")
        .when(F.col("used_key").isNull(), "missing_key")
        .when(is_valid_base64, OK)
        .otherwise("bad_base64")
    )
    return (
        # Use a generator so the body is parsed once per row; a projection would be inlined into downstream filters.
        requests.withColumn(
            "body", F.explode(F.array(F.when(_is_json_object("raw_body"), body)))
        )
        .withColumn("used_key", F.when(F.col("body").isNotNull(), used_key))
        .withColumn("base64", F.regexp_replace(payload, "[^A-Za-z0-9+/=]+", ""))
        .withColumn("status", status)
        .withColumn("file_bytes", F.when(F.col("status") == OK, F.unbase64("base64")))
        .drop("raw_body", "body", "base64")
    )


def count_outcomes_by_caller(requests: DataFrame) -> DataFrame:
    """Count each caller's requests by outcome: ``ok`` if they can be scored, otherwise the failure reason."""
    parsed_df = parse_request_bodies(repartition_if_small(requests, "request_id"))
    outcome = F.coalesce(
        F.nullif("status", F.lit(OK)),
        rejection_reason(SILVER_PROFILE.min_side),
        F.lit(OK),
    )
    counts_df = (
        decode_first_strip(parsed_df, packed=True)
        .select("request_id", "received_at", "caller", outcome.alias("outcome"))
        .distinct()
        .groupBy(F.coalesce("caller", F.lit("unknown")).alias("caller"), "outcome")
        .agg(
            F.count("*").alias("num_requests"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    share = F.col("num_requests") / F.sum("num_requests").over(
        Window.partitionBy("caller")
    )
    timestamp_cols = "first_received_at", "last_received_at"
    return counts_df.select(
        "caller", "outcome", "num_requests", share.alias("share"), *timestamp_cols
    )
