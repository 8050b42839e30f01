"""Declared schemas of the account and store price data.

Feeds are read with these schemas rather than inferred ones, so a delivery
whose column types drift fails at the read instead of deep inside a merge.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = "struct<street:string,postcode:string,city:string>"

# Business columns of an account, in table order (key first).
ACCOUNT_BUSINESS = (
    "account_id bigint, full_name string, age int, city string, country string, segment string, "
    f"email string, credit_limit decimal(12,2), tags array<string>, address {ADDRESS}"
)

ACCOUNT_CHANGES = (
    "change_id bigint, batch_id bigint, account_id bigint, full_name string, age int, city string, "
    f"country string, segment string, email string, credit_limit decimal(12,2), tags array<string>, "
    f"address {ADDRESS}, effective_date timestamp, prev_city string, extracted_at timestamp, "
    "source_system string"
)

ACCOUNT_DIM = f"{ACCOUNT_BUSINESS}, created_at timestamp, updated_at timestamp"

ACCOUNT_HISTORY = (
    f"{ACCOUNT_BUSINESS}, effective_date timestamp, end_date timestamp, is_current boolean, "
    "created_at timestamp, updated_at timestamp, created_by string, updated_by string"
)

ACCOUNT_PREV = (
    "account_id bigint, full_name string, age int, city string, segment string, email string, "
    "prev_city string, prev_segment string, is_current boolean, created_at timestamp, updated_at timestamp"
)

BATCH_MANIFEST = (
    "batch_id bigint, target string, as_of timestamp, actor string, source_system string, "
    "received_at timestamp"
)

STORE_PRICE = (
    "store_id bigint, sku string, price decimal(10,2), currency string, status string, "
    "valid_from string, valid_to string, is_current boolean"
)

STORE_PRICE_CHANGES = (
    "change_id bigint, batch_id bigint, store_id bigint, sku string, price decimal(10,2), "
    "currency string, status string, extracted_at timestamp"
)

STORE_PRICE_HISTORY = (
    "store_id bigint, sku string, price decimal(10,2), currency string, status string, "
    "effective_date timestamp, end_date timestamp, is_current boolean"
)

# Column lists used by the account jobs.
ACCOUNT_KEY = ["account_id"]
ACCOUNT_TRACKED = ["full_name", "age", "city", "country", "segment", "email", "credit_limit"]
ACCOUNT_COLUMNS = [f.split()[0] for f in ACCOUNT_BUSINESS.split(", ")]
ACCOUNT_PREV_TRACKED = ["full_name", "age", "city", "segment", "email"]
ACCOUNT_PREV_COLUMNS = ["city", "segment"]
STORE_KEY = ["store_id", "sku"]
STORE_TRACKED = ["price", "status"]


def struct_type(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
