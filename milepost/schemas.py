"""Column names and types of the raw datasets and of the star schema."""

from pyspark.sql.types import (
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
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps internal column names to accident CSV header names, in file order.
ACCIDENT_HEADERS = {
    "id": "ID",
    "provider": "Source",
    "severity": "Severity",
    "start_time": "Start_Time",
    "end_time": "End_Time",
    "start_lat": "Start_Lat",
    "start_lng": "Start_Lng",
    "distance": "Distance(mi)",
    "description": "Description",
    "street": "Street",
    "side": "Side",
    "city": "City",
    "county": "County",
    "state": "State",
    "zipcode": "Zipcode",
    "timezone": "Timezone",
    "airport_code": "Airport_Code",
    "weather_timestamp": "Weather_Timestamp",
    "temperature": "Temperature(F)",
    "humidity": "Humidity(%)",
    "pressure": "Pressure(in)",
    "visibility": "Visibility(mi)",
    "wind_direction": "Wind_Direction",
    "wind_speed": "Wind_Speed(mph)",
    "precipitation": "Precipitation(in)",
    "weather_condition": "Weather_Condition",
    "crossing": "Crossing",
    "junction": "Junction",
    "traffic_signal": "Traffic_Signal",
    "sunrise_sunset": "Sunrise_Sunset",
}

# Columns required in every accident file to build the lake, in file order.
REQUIRED_COLUMNS = (
    "id",
    "severity",
    "start_time",
    "end_time",
    "distance",
    "description",
    "city",
    "state",
    "timezone",
    "airport_code",
    "weather_timestamp",
    "temperature",
    "humidity",
    "pressure",
    "visibility",
    "wind_direction",
    "wind_speed",
    "precipitation",
    "weather_condition",
)
REQUIRED_HEADERS = [ACCIDENT_HEADERS[name] for name in REQUIRED_COLUMNS]

MEASURES = (
    "distance",
    "temperature",
    "wind_speed",
    "humidity",
    "pressure",
    "visibility",
    "precipitation",
)
CITY_KEY = ("city_name", "state_code")
CITY_ATTRIBUTES = (
    "state",
    "total_population",
    "average_household_size",
    "median_age",
    "number_of_veterans",
)
WEATHER_KEY = ("condition", "wind_direction", "airport_code")
STREET_KEY = ("state", "city", "street")
FACT_PARTITIONS = ("year", "month")

RAW_ACCIDENTS = struct_of(**dict.fromkeys(ACCIDENT_HEADERS, TEXT))

DELIVERIES = struct_of(
    update_id=BIGINT, received_at=TIMESTAMP_NTZ, **dict.fromkeys(ACCIDENT_HEADERS, TEXT)
)

CENSUS_FIELDS = struct_of(
    city=TEXT,
    state=TEXT,
    state_code=TEXT,
    total_population=BIGINT,
    number_of_veterans=BIGINT,
    average_household_size=DOUBLE,
    median_age=DOUBLE,
    race=TEXT,
    count=BIGINT,
)

CENSUS_RECORDS = struct_of(
    recordid=TEXT, record_timestamp=TIMESTAMP_NTZ, fields=CENSUS_FIELDS
)

CSV_RECORDS = struct_of(file_name=TEXT, record_no=BIGINT, record_text=TEXT)

JSON_LINES = struct_of(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

CITIES = struct_of(
    city_id=BIGINT,
    city_name=TEXT,
    state=TEXT,
    state_code=TEXT,
    total_population=BIGINT,
    average_household_size=DOUBLE,
    median_age=DOUBLE,
    number_of_veterans=BIGINT,
)

WEATHER_CONDITIONS = struct_of(
    weather_condition_id=BIGINT, condition=TEXT, wind_direction=TEXT, airport_code=TEXT
)

ACCIDENTS = struct_of(
    accident_id=TEXT,
    year=INT,
    month=INT,
    start_time=DATE,
    timezone=TEXT,
    severity=TEXT,
    distance=TEXT,
    description=TEXT,
    temperature=TEXT,
    wind_speed=TEXT,
    humidity=TEXT,
    pressure=TEXT,
    visibility=TEXT,
    precipitation=TEXT,
    city_id=BIGINT,
    weather_condition_id=BIGINT,
)

TYPED_ACCIDENTS = struct_of(
    accident_id=TEXT,
    year=INT,
    month=INT,
    datetime=TIMESTAMP_NTZ,
    severity=INT,
    distance=DOUBLE,
    description=TEXT,
    temperature=DOUBLE,
    wind_speed=DOUBLE,
    humidity=DOUBLE,
    pressure=DOUBLE,
    visibility=DOUBLE,
    precipitation=DOUBLE,
    city_id=BIGINT,
    weather_condition_id=BIGINT,
)
