"""Typed views of change documents and the fields the jobs derive from them.

A change envelope carries the document as extended JSON text in ``after`` (and a pre-image in
``before``).  Jobs parse it once with a narrow declared schema; fields that a job does not
declare are skipped by the parser instead of being materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import json_to_struct, nested_path, parsed_ok

# Path to the ad referral inside a release document's chat metadata.
REFERRAL_PATH = ("metadata", "metadata", "entry", 0, "changes", 0, "value", "messages", 0, "referral")

REFERRAL_DDL = (
    "metadata: struct<entry: array<struct<changes: array<struct<value: struct<"
    "messages: array<struct<referral: struct<body: string, source_id: string>>>>>>>>>"
)

# Fields of release documents that the keyed tables, reports and the flatten job read.
RELEASE_DOC_DDL = (
    "_id struct<`$oid`: string>, campaign_id bigint, coupon_code string, status string, "
    "phone_number variant, createdAt struct<`$date`: variant>, updatedAt struct<`$date`: variant>, "
    f"metadata struct<receivedAt: variant, {REFERRAL_DDL}>"
)

# Fields of request documents.
REQUEST_DOC_DDL = (
    "_id struct<`$oid`: string>, campaign_id bigint, phone_number variant, request_status string, "
    "quantity bigint, createdAt struct<`$date`: bigint>, updatedAt struct<`$date`: bigint>"
)

# Fields of redemption documents.
REDEEM_DOC_DDL = (
    "_id struct<`$oid`: string>, coupon_code string, phone_number variant, outlet_id string, "
    "status string, redeemedAt struct<`$date`: bigint>"
)

# The key of a document-store message: {"id": "{\"$oid\": \"...\"}"}.
KEY_ID_PATH = "$.id"


def parse_document(df: DataFrame, ddl: str, column: str = "after", into: str = "doc") -> DataFrame:
    """Add ``into`` (the typed struct) and ``into_ok`` (text parsed as a JSON object)."""
    parsed = json_to_struct(F.col(column), ddl)
    return df.withColumn(into, parsed).withColumn(f"{into}_ok", parsed_ok(F.col(column), F.col(into)))


def doc_oid(doc: str = "doc") -> Column:
    """``_id.$oid`` of a parsed document; null when ``_id`` is not an object holding ``$oid``."""
    return F.col(doc).getField("_id").getField("$oid")


def text_oid(text) -> Column:
    """``_id.$oid`` read straight from document text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.get_json_object(text, "$._id.$oid")


def key_oid(key) -> Column:
    """The ``$oid`` inside a message key ``{"id": "{\\"$oid\\": ...}"}`` (given as text)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.get_json_object(F.get_json_object(key, KEY_ID_PATH), "$.$oid")


def envelope_oid(after="after", before="before") -> Column:
    """Document id from ``after``, falling back to the pre-image ``before`` (deletes)."""
    return F.coalesce(text_oid(after), text_oid(before))


def referral(doc: str = "doc") -> Column:
    """Referral struct of the first message of the first change of the first entry."""
    return nested_path(F.col(doc), *REFERRAL_PATH)
