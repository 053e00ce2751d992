"""File and table names within the raw, processed and results directories."""

# Relative to the raw directory.
RAW_FLIGHTS = "flights"
RAW_WEATHER = "weather"
AIRPORT_DIRECTORY = "airports.csv"
HUB_ZONES = "hub_zones.csv"

# Relative to the processed directory.
FLIGHTS_CLEAN = "flights_clean"
WEATHER_CLEAN = "weather_clean"
FLIGHTS_WITH_WEATHER = "flights_with_weather"
FEATURES = "features"
FLIGHTS_CURRENT = "flights_current"
FLIGHTS_QUARANTINE = "flights_set_aside"
TEST_YEAR_PREDICTIONS = "test_year_predictions"

# Tables required in every processed directory, mapped to their date columns.
DATE_COLUMNS = {
    FLIGHTS_CLEAN: "FlightDate",
    WEATHER_CLEAN: "obs_date",
    FLIGHTS_WITH_WEATHER: "FlightDate",
    FEATURES: "FlightDate",
}

# Relative to the results directory, alongside the report documents.
EVALUATION_DOCUMENT = "model_evaluation.json"
