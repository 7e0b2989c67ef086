"""Column names and table schemas shared across the library."""

# Header names of the time, zone and load columns in a metered load export.
RAW_TIME_COLUMN = "datetime_beginning_ept"
RAW_ZONE_COLUMN = "load_area"
RAW_MW_COLUMN = "mw"
RAW_LOAD_COLUMNS = (RAW_TIME_COLUMN, RAW_ZONE_COLUMN, RAW_MW_COLUMN)

# Weather measures to retain, in output order: temperature, dew point, relative humidity,
# precipitation, wind speed, pressure and condition code.
MEASURES = ("temp", "dwpt", "rhum", "prcp", "wspd", "pres", "coco")

ZONE_TIME_KEY = ("zone", "timestamp")
READING_COLUMNS = (*ZONE_TIME_KEY, "load_mw")
LINE_ORDER_COLUMNS = ("file_path", "line_no")
MODEL_KEY = ("zone", "day_of_week", "hour")
POINT_KEY = ("lat", "lon")

_MEASURE_FIELDS = ", ".join(f"{measure} double" for measure in MEASURES)

RAW_LOAD_SCHEMA = (
    f"file_path string, line_no bigint, {RAW_TIME_COLUMN} string, {RAW_ZONE_COLUMN} string, {RAW_MW_COLUMN} string, "
    "received_at timestamp_ntz"
)
READING_SCHEMA = "zone string, timestamp timestamp_ntz, load_mw double, file_path string, line_no bigint"
LINE_SCHEMA = f"{READING_SCHEMA}, received_at timestamp_ntz"
MODEL_SCHEMA = "zone string, day_of_week int, hour int, load_mean double"
FORECAST_SCHEMA = "date date, zone string, timestamp timestamp_ntz, pred_load_mw bigint"
FORECAST_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, target_date string, zones string"
)
OBSERVATION_SCHEMA = f"lat double, lon double, time timestamp_ntz, {_MEASURE_FIELDS}, issued_at timestamp_ntz"
WEATHER_SCHEMA = f"timestamp timestamp_ntz, zone string, {_MEASURE_FIELDS}"
ARCHIVE_SCHEMA = f"obs_time string, zone string, {_MEASURE_FIELDS}"
