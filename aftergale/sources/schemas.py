"""Explicit schemas. Code columns are never inferred, since inference would drop leading zeros."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _build_schema(*base_fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


def build_string_schema(*names: str) -> StructType:
    """Build a schema that reads the named columns as strings."""
    return _build_schema(**dict.fromkeys(names, TEXT))


STORM_WINDS = _build_schema(
    storm_id=TEXT,
    adm2_id=TEXT,
    date_time_max_wind=TIME,
    vmax_sust=DOUBLE,
    received_at=TIME,
)
DEATH_COUNTS = _build_schema(
    adm2=TEXT,
    region=TEXT,
    year=INT,
    month=INT,
    sex=TEXT,
    age_group=TEXT,
    office_id=LONG,
    deaths=LONG,
    population=DOUBLE,
    received_at=TIME,
)
AREA_CODES = _build_schema(
    area_code=TEXT,
    name=TEXT,
    correspondence_code=TEXT,
    geographic_level=TEXT,
    old_names=TEXT,
    city_class=TEXT,
    income_classification=TEXT,
    urban_rural=TEXT,
    population_2020=DOUBLE,
    status=TEXT,
)

# Input table schemas by name. The last four hold raw file contents, one row per file.
TABLES = {
    "storm_winds": STORM_WINDS,
    "death_counts": DEATH_COUNTS,
    "daily_temperature": _build_schema(
        id_2=TEXT, name_2=TEXT, date=TEXT, t2m=DOUBLE, file_year=INT
    ),
    "area_codes": AREA_CODES,
    "boundaries": _build_schema(shape_id=TEXT, shape_name=TEXT, geometry=TEXT),
    "name_overrides": _build_schema(correspondence_code=TEXT, manual_name=TEXT),
    "name_aliases": _build_schema(from_name=TEXT, to_name=TEXT),
    "wind_files": _build_schema(file_name=TEXT, content=TEXT),
    "boundary_files": _build_schema(file_name=TEXT, content=TEXT),
    "death_files": _build_schema(file_name=TEXT, content=BinaryType()),
    "temperature_files": _build_schema(
        file_name=TEXT, folder=TEXT, file_year=INT, content=BinaryType()
    ),
}

# Raw file schemas, using the providers' column names. Readers convert the names to lower case.
WIND_FILE = _build_schema(
    storm_id=TEXT, ADM2_id=TEXT, date_time_max_wind=TIME, vmax_sust=DOUBLE
)
DEATH_FILE = _build_schema(
    ADM2=TEXT,
    region=TEXT,
    year=INT,
    month=INT,
    sex=TEXT,
    deaths=LONG,
    population=DOUBLE,
)
DEATH_FILE_METADATA = _build_schema(provisional=BooleanType(), compiled=TIME)
# Imports also read the remaining input table columns when a file has them.
FULL_WIND_FILE = _build_schema(*WIND_FILE, received_at=TIME)
FULL_DEATH_FILE = _build_schema(
    *DEATH_FILE, age_group=TEXT, office_id=LONG, received_at=TIME
)
TEMPERATURE_FILE = _build_schema(ID_2=TEXT, NAME_2=TEXT, date=DateType(), t2m=DOUBLE)
BOUNDARY_PROPERTIES = {"shape_id": "shapeID", "shape_name": "shapeName"}

# Schemas of the intermediate CSV outputs read by downstream jobs.
CLEAN_EXPOSURE = _build_schema(
    *STORM_WINDS,
    vmax_sust_knots=DOUBLE,
    cyclone_category=TEXT,
    year=INT,
    month=INT,
    day=INT,
    adm2_name=TEXT,
    adm2_merge_key=TEXT,
)
CLEAN_OUTCOME = _build_schema(*DEATH_COUNTS, adm2_name=TEXT, adm2_merge_key=TEXT)
MERGED_PANEL = _build_schema(
    *CLEAN_OUTCOME,
    cyclone_exposure_1month=INT,
    cyclone_exposure_3month=INT,
    max_wind_knots=DOUBLE,
    storm_count=LONG,
)
