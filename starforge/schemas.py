"""Declared schemas of the raw sources and of the star tables.

Raw column names follow the delivered files, lower-cased. Star table columns and
types follow the warehouse DDL; ``REQUIRED`` and ``MAX_LENGTH`` carry its
``NOT NULL`` and ``CHAR(n)``/``NVARCHAR(n)`` constraints, which Parquet tables
cannot enforce and the quality checks therefore test.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType, IntegerType,
    LongType, ShortType, StringType, StructField, StructType, TimestampType,
)

_SIMPLE_TYPES = {
    "string": StringType(), "double": DoubleType(), "float": FloatType(),
    "bigint": LongType(), "int": IntegerType(), "smallint": ShortType(),
    "date": DateType(), "boolean": BooleanType(), "timestamp": TimestampType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def ddl_schema(ddl: str) -> StructType:
    """A flat ``name type, ...`` list as a StructType (no session needed)."""
    parts = re.split(r",\s*(?![^()]*\))", ddl.strip())
    fields = []
    for part in parts:
        name, type_name = part.strip().split(None, 1)
        fields.append(StructField(name, _type(type_name.strip().lower()), True))
    return StructType(fields)


# Raw arrival forms, 28 columns in delivery order.
RAW_ARRIVALS_DDL = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear double, dtaddto string, gender string, insnum string, airline string, "
    "admnum double, fltno string, visatype string"
)
RAW_ARRIVALS = ddl_schema(RAW_ARRIVALS_DDL)
# Some deliveries store every number of a form as a whole one.
WHOLE_NUMBER_ARRIVALS = ddl_schema(RAW_ARRIVALS_DDL.replace("double", "bigint"))

RAW_DEMOGRAPHICS_DDL = (
    "city string, state string, median_age double, male_population bigint, "
    "female_population bigint, total_population bigint, number_of_veterans bigint, "
    "foreign_born bigint, average_household_size double, state_code string, "
    "race string, count bigint"
)
RAW_DEMOGRAPHICS = ddl_schema(RAW_DEMOGRAPHICS_DDL)

RAW_AIRPORTS_DDL = (
    "ident string, type string, name string, elevation_ft double, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)
RAW_AIRPORTS = ddl_schema(RAW_AIRPORTS_DDL)

# Declared schemas of every input table, so reads need no footer inference.
INPUT_DDL = {
    "arrival_records": RAW_ARRIVALS_DDL,
    "city_demographics": RAW_DEMOGRAPHICS_DDL,
    "airport_codes": RAW_AIRPORTS_DDL,
    "country_temperatures": (
        "dt date, average_temperature double, average_temperature_uncertainty double, "
        "country string"),
    "city_temperatures": (
        "dt date, average_temperature double, average_temperature_uncertainty double, "
        "city string, country string, latitude string, longitude string"),
    "code_labels": "line_no bigint, line string",
    "port_codes": "code string, port string, state string",
    "country_codes": "code bigint, name string",
    "state_codes": "code string, state string",
    "visa_modes": "id bigint, mode string",
    "visa_types": "code string, mode string, description string",
    "arrival_modes": "id bigint, name string",
}
INPUTS = {name: ddl_schema(ddl) for name, ddl in INPUT_DDL.items()}

# Star tables, in warehouse column order.
STAR_DDL = {
    "fact_immigration": (
        "id bigint, report_year smallint, report_month smallint, "
        "birth_country_code string, residence_country_code string, gender string, "
        "birth_year smallint, person_age smallint, admission_number bigint, "
        "added_date date, us_airport_code string, us_state_code string, "
        "arrival_date date, arrival_type_id smallint, visa_mode_id smallint, "
        "visa_type_code string, airline_code string, flight_number string, "
        "allowed_stay_date date, departure_date date, stay_days int"
    ),
    "dim_date": (
        "date date, year smallint, quarter smallint, month smallint, "
        "day_of_week smallint, day_of_month smallint, day_of_year smallint, "
        "week_of_year smallint"
    ),
    "dim_country": "code string, name string, avg_temp_cels double",
    "dim_us_airport": (
        "local_code string, type string, name string, elevation_ft float, "
        "us_state_code string, municipality string, coordinates string"
    ),
    "dim_us_state": (
        "us_state_code string, us_state_name string, male_count int, female_count int, "
        "total_population bigint, veteran_count int, foreigner_count int, "
        "indian_count int, asian_count int, black_count int, hispanic_count int, "
        "white_count int, male_pct decimal(5,2), female_pct decimal(5,2), "
        "veteran_pct decimal(5,2), foreigner_pct decimal(5,2), indian_pct decimal(5,2), "
        "asian_pct decimal(5,2), black_pct decimal(5,2), hispanic_pct decimal(5,2), "
        "white_pct decimal(5,2), median_age float, avg_household_size float"
    ),
    "dim_arrival_type": "id smallint, name string",
    "dim_visa_mode": "id smallint, name string",
    "dim_visa_type": "code string, mode string, description string",
}
STAR = {name: ddl_schema(ddl) for name, ddl in STAR_DDL.items()}

# Dimension tables first, then the fact: the order loads and creates use.
STAR_TABLES = [
    "dim_arrival_type", "dim_visa_type", "dim_visa_mode", "dim_date",
    "dim_country", "dim_us_airport", "dim_us_state", "fact_immigration",
]

# NOT NULL columns of the warehouse DDL.
REQUIRED = {
    "dim_arrival_type": ["id", "name"],
    "dim_visa_type": ["code", "mode", "description"],
    "dim_visa_mode": ["id", "name"],
    "dim_date": ["date", "year", "quarter", "month", "day_of_week", "day_of_month",
                 "day_of_year", "week_of_year"],
    "dim_country": ["code", "name"],
    "dim_us_airport": ["local_code", "type", "name", "us_state_code"],
    "dim_us_state": ["us_state_code", "us_state_name"],
    "fact_immigration": ["id", "report_year", "report_month"],
}

# Character bounds of the warehouse DDL's CHAR(n) and NVARCHAR(n) columns.
MAX_LENGTH = {
    "fact_immigration": {
        "birth_country_code": 3, "residence_country_code": 3, "gender": 1,
        "us_airport_code": 5, "us_state_code": 3, "visa_type_code": 3,
        "airline_code": 10, "flight_number": 10,
    },
    "dim_country": {"code": 3, "name": 100},
    "dim_us_airport": {"local_code": 5, "type": 50, "name": 300, "us_state_code": 3,
                       "municipality": 100, "coordinates": 200},
    "dim_us_state": {"us_state_code": 3, "us_state_name": 100},
    "dim_arrival_type": {"name": 50},
    "dim_visa_mode": {"name": 50},
    "dim_visa_type": {"code": 3, "mode": 50, "description": 255},
}

# Primary keys and other unique columns of the warehouse DDL.
UNIQUE_KEYS = [
    ("fact_immigration", "id"),
    ("dim_date", "date"),
    ("dim_country", "code"),
    ("dim_country", "name"),
    ("dim_us_airport", "local_code"),
    ("dim_us_state", "us_state_code"),
    ("dim_us_state", "us_state_name"),
    ("dim_arrival_type", "id"),
    ("dim_arrival_type", "name"),
    ("dim_visa_mode", "id"),
    ("dim_visa_mode", "name"),
    ("dim_visa_type", "code"),
]

# Fact foreign keys: fact column -> (dimension table, dimension column).
FOREIGN_KEYS = {
    "birth_country_code": ("dim_country", "code"),
    "residence_country_code": ("dim_country", "code"),
    "added_date": ("dim_date", "date"),
    "us_airport_code": ("dim_us_airport", "local_code"),
    "us_state_code": ("dim_us_state", "us_state_code"),
    "arrival_date": ("dim_date", "date"),
    "arrival_type_id": ("dim_arrival_type", "id"),
    "visa_mode_id": ("dim_visa_mode", "id"),
    "visa_type_code": ("dim_visa_type", "code"),
    "allowed_stay_date": ("dim_date", "date"),
    "departure_date": ("dim_date", "date"),
}
