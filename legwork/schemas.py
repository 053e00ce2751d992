"""Column names, data types and on-time performance thresholds."""

# A flight is on time up to and including this many minutes of delay.
ON_TIME_MINUTES = 15

# Training years for the models and history features, and the held-out test year.
FIRST_TRAINING_YEAR = 2019
LAST_TRAINING_YEAR = 2023
TEST_YEAR = 2024

# Inclusive date range of weather observations to keep.
FIRST_WEATHER_DATE = "2019-01-01"
LAST_WEATHER_DATE = "2024-12-31"

MONTH_COLUMNS = ("Year", "Month")
ROUTE_COLUMNS = ("Origin", "Dest")

# Columns selected from the monthly on-time files, with their target types.
FLIGHT_TYPES = {
    "FlightDate": "date",
    "Reporting_Airline": "string",
    "Tail_Number": "string",
    "Flight_Number_Reporting_Airline": "int",
    "Origin": "string",
    "OriginCityName": "string",
    "Dest": "string",
    "DestCityName": "string",
    "CRSDepTime": "int",
    "DepTime": "int",
    "DepDelay": "double",
    "CRSArrTime": "int",
    "ArrTime": "int",
    "ArrDelay": "double",
    "Cancelled": "int",
    "CancellationCode": "string",
    "Diverted": "int",
    "Distance": "double",
    "CarrierDelay": "double",
    "WeatherDelay": "double",
    "NASDelay": "double",
    "SecurityDelay": "double",
    "LateAircraftDelay": "double",
}
FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)

# These columns must be non-null for a flight to be usable in any report or model.
REQUIRED_FLIGHT_VALUES = (
    "FlightDate",
    "Reporting_Airline",
    "Origin",
    "Dest",
    "CRSDepTime",
    "DepDelay",
    "ArrDelay",
)
REQUIRED_FLIGHT_COLUMNS = (*REQUIRED_FLIGHT_VALUES, "Cancelled", "Diverted")

# Columns that identify a flight leg. Not a unique key: a leg can be reported more than once.
LEG_COLUMNS = (
    "FlightDate",
    "Reporting_Airline",
    "Tail_Number",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "Dest",
    "CRSDepTime",
)

CAUSE_COLUMNS = (
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

# Maps each weather station measurement to the column name of its hourly mean.
WEATHER_MEASURES = {
    "tmpf": "temperature",
    "dwpf": "dewpoint",
    "relh": "humidity",
    "drct": "wind_direction",
    "sknt": "wind_speed",
    "vsby": "visibility",
    "p01i": "precipitation",
}
WEATHER_READINGS = ("tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "vsby", "wxcodes")
REQUIRED_WEATHER_COLUMNS = ("station", "valid")
WEATHER_COLUMNS = (*REQUIRED_WEATHER_COLUMNS, *WEATHER_READINGS)
WEATHER_FLAGS = (
    "has_weather_data",
    "is_low_visibility",
    "is_high_wind",
    "has_precipitation",
)

AIRPORT_DETAIL_TYPES = {
    "airport_name": "string",
    "latitude_deg": "double",
    "longitude_deg": "double",
}

CALENDAR_COLUMNS = (*MONTH_COLUMNS, "DayOfWeek", "DepHour")
UTC_COLUMNS = ("origin_tz", "dep_utc_ts", "dep_utc_date", "dep_utc_hour")
HOURLY_COLUMNS = (*WEATHER_MEASURES.values(), "weather_codes")
ROTATION_COLUMNS = (
    "flight_leg",
    "prev_arr_delay",
    "prev_origin",
    "prev_dest",
    "cumulative_delay",
    "inherited_delay",
    "delay_recovery",
)
HISTORY_COLUMNS = (
    "route_total_flights",
    "route_avg_delay",
    "route_on_time_rate",
    "carrier_avg_delay",
    "carrier_on_time_rate",
    "origin_avg_dep_delay",
    "origin_std_dep_delay",
)
FEATURE_COLUMNS = (
    *FLIGHT_COLUMNS,
    *CALENDAR_COLUMNS,
    *UTC_COLUMNS,
    *HOURLY_COLUMNS,
    *WEATHER_FLAGS,
    *ROTATION_COLUMNS,
    *HISTORY_COLUMNS,
)
