"""Reader for case reports stored as plain CSV files, and default lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import ROW_ID
from panelcast.sources.case_files import HEADER_NAMES, NULL_MARKERS, parse_fields
from panelcast.sources.tables import SCHEMAS, SOURCE_COLUMNS, to_ddl

# Null markers commonly written by spreadsheets, databases and DataFrame libraries.
EXPORTED_NULL_MARKERS = (
    *NULL_MARKERS,
    "nan",
    "null",
    "NULL",
    "None",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
)

# Monthly climate normals for South and Southeast Asia, January to December, in degrees Celsius and mm of rain.
MONSOON_TEMPERATURES = (
    22.0,
    24.0,
    27.0,
    29.0,
    30.0,
    29.0,
    28.0,
    28.0,
    28.0,
    27.0,
    25.0,
    23.0,
)
MONSOON_RAINFALL = (
    10.0,
    20.0,
    40.0,
    80.0,
    150.0,
    300.0,
    350.0,
    320.0,
    280.0,
    150.0,
    50.0,
    15.0,
)

# Latitude and longitude of the capitals in that region.
CAPITALS = (
    ("BGD", 23.8103, 90.4125),
    ("THA", 13.7563, 100.5018),
    ("IDN", -6.2088, 106.8456),
    ("IND", 28.6139, 77.2090),
    ("LKA", 6.9271, 79.8612),
    ("MMR", 16.8661, 96.1951),
    ("NPL", 27.7172, 85.3240),
    ("MDV", 4.1755, 73.5093),
    ("TLS", -8.5569, 125.5603),
    ("BTN", 27.4728, 89.6390),
)


def default_normals(spark: SparkSession) -> DataFrame:
    monthly_normals = zip(range(1, 13), MONSOON_TEMPERATURES, MONSOON_RAINFALL)
    return spark.createDataFrame(
        list(monthly_normals), to_ddl(SCHEMAS["climate_normals"])
    )


def default_coordinates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CAPITALS, to_ddl(SCHEMAS["country_coords"]))


def read_case_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size that have the same header and one record per line.

    Columns are matched by name and validated with :func:`parse_fields`, so invalid rows have a ``reason``.
    ``row_id`` increases in file order but depends on the input partitioning, so write the result before using it.
    """
    options = {"header": True, "escape": '"'}
    schema = spark.read.csv(path, **options).schema
    header = [name.lower() for name in schema.names]
    df = spark.read.csv(
        path,
        schema.add("_malformed", "string"),
        columnNameOfCorruptRecord="_malformed",
        **options,
    )
    df = df.toDF(*(f"_c{index}" for index in range(len(header))), "_malformed")
    cells = {
        column: f"_c{header.index(name)}" if name in header else "string(NULL)"
        for column, name in HEADER_NAMES.items()
    }
    raw_line = f"coalesce(_malformed, to_csv(struct({', '.join(df.columns[:-1])})))"
    return parse_fields(
        df, cells, is_well_shaped="_malformed IS NULL", missing=EXPORTED_NULL_MARKERS
    ).selectExpr(
        f"monotonically_increasing_id() AS {ROW_ID}",
        *SOURCE_COLUMNS,
        "convert_timezone('UTC', localtimestamp()) AS received_at",
        "reason",
        f"nvl2(reason, {raw_line}, NULL) AS raw_line",
    )
