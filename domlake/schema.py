"""Column lists and schemas of the register at each stage of its life."""

from pyspark.sql import types as T

# The twelve register columns, in the order the source publishes them.
REGISTER_COLUMNS = [
    "house_id",
    "latitude",
    "longitude",
    "maintenance_year",
    "square",
    "population",
    "region",
    "locality_name",
    "address",
    "full_address",
    "communal_service_id",
    "description",
]

# Columns added when a file is landed: the snapshot day it belongs to, the
# landed path and the landing time.
LANDING_COLUMNS = ["snapshot_date", "source_file", "loaded_at"]

# The four text columns that cleaning retypes.
CLEANED_TEXT_COLUMNS = ["maintenance_year", "square", "population", "communal_service_id"]

# Unsigned ranges of the mart.
HOUSE_ID_MAX = 4_294_967_295
UINT16_MAX = 65_535


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw rows as read from CSV: identifiers and coordinates typed, the rest text.
RAW_SCHEMA = _struct(
    [
        ("house_id", T.LongType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
        ("maintenance_year", T.StringType()),
        ("square", T.StringType()),
        ("population", T.StringType()),
        ("region", T.StringType()),
        ("locality_name", T.StringType()),
        ("address", T.StringType()),
        ("full_address", T.StringType()),
        ("communal_service_id", T.StringType()),
        ("description", T.StringType()),
    ]
)

# Cleaned register rows; also the layout of the staged CSV files.
CLEAN_SCHEMA = _struct(
    [
        ("house_id", T.LongType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
        ("maintenance_year", T.IntegerType()),
        ("square", T.DoubleType()),
        ("population", T.IntegerType()),
        ("region", T.StringType()),
        ("locality_name", T.StringType()),
        ("address", T.StringType()),
        ("full_address", T.StringType()),
        ("communal_service_id", T.DoubleType()),
        ("description", T.StringType()),
    ]
)

# The mart: cleaned columns plus the day the rows were appended.
MART_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("run_date", T.DateType(), True)])

MART_COLUMNS = REGISTER_COLUMNS + ["run_date"]
