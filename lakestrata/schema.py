"""Column names and schemas shared by the layers."""

from __future__ import annotations

from pyspark.sql import types as T

SNAPSHOT = ["source", "run_date"]
SLOT = ["source", "run_date", "page", "pos"]
PAGE_KEY = ["source", "run_date", "page"]

# Record fields in the order the landed (bronze) layer carries them.
RECORD_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state",
]
# The curated (silver) layer keeps the same fields with the location last.
CURATED_FIELDS = [f for f in RECORD_FIELDS if f != "state_province"] + ["state_province"]
DOUBLE_FIELDS = {"longitude", "latitude"}

REQUIRED_FIELDS = ["id", "name", "brewery_type"]
LOCATION = "state_province"
FALLBACK = "state"
DEFAULT_LOCATION = "Unknown"
PAGE_SIZE = 50

SUMMARY_COLUMNS = ["source", "run_date", "brewery_type", "state_province", "qtd_breweries"]


def record_struct(fields: list[str] = RECORD_FIELDS) -> T.StructType:
    return T.StructType([
        T.StructField(f, T.DoubleType() if f in DOUBLE_FIELDS else T.StringType())
        for f in fields
    ])


SNAPSHOT_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("run_date", T.DateType())])

CURATED_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + record_struct(CURATED_FIELDS).fields
)

LANDED_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("run_date", T.DateType()),
     T.StructField("page", T.IntegerType()), T.StructField("pos", T.IntegerType()),
     T.StructField("fetched_at", T.TimestampNTZType())]
    + record_struct(RECORD_FIELDS).fields
)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("brewery_type", T.StringType()),
    T.StructField("state_province", T.StringType()),
    T.StructField("qtd_breweries", T.LongType()),
])
