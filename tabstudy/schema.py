"""Column names and types of the accident report table and the study's feature layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The 46 report columns as delivered by the feeds, in the table's own order, with their types.
REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ID", T.StringType()),
    ("Source", T.StringType()),
    ("Severity", T.IntegerType()),
    ("Start_Time", T.TimestampNTZType()),
    ("End_Time", T.TimestampNTZType()),
    ("Start_Lat", T.DoubleType()),
    ("Start_Lng", T.DoubleType()),
    ("End_Lat", T.DoubleType()),
    ("End_Lng", T.DoubleType()),
    ("Distance_mi", T.DoubleType()),
    ("Description", T.StringType()),
    ("Street", T.StringType()),
    ("City", T.StringType()),
    ("County", T.StringType()),
    ("State", T.StringType()),
    ("Zipcode", T.StringType()),
    ("Country", T.StringType()),
    ("Timezone", T.StringType()),
    ("Airport_Code", T.StringType()),
    ("Weather_Timestamp", T.TimestampNTZType()),
    ("Temperature_F", T.DoubleType()),
    ("Wind_Chill_F", T.DoubleType()),
    ("Humidity_pct", T.DoubleType()),
    ("Pressure_in", T.DoubleType()),
    ("Visibility_mi", T.DoubleType()),
    ("Wind_Direction", T.StringType()),
    ("Wind_Speed_mph", T.DoubleType()),
    ("Precipitation_in", T.DoubleType()),
    ("Weather_Condition", T.StringType()),
    ("Amenity", T.BooleanType()),
    ("Bump", T.BooleanType()),
    ("Crossing", T.BooleanType()),
    ("Give_Way", T.BooleanType()),
    ("Junction", T.BooleanType()),
    ("No_Exit", T.BooleanType()),
    ("Railway", T.BooleanType()),
    ("Roundabout", T.BooleanType()),
    ("Station", T.BooleanType()),
    ("Stop", T.BooleanType()),
    ("Traffic_Calming", T.BooleanType()),
    ("Traffic_Signal", T.BooleanType()),
    ("Turning_Loop", T.BooleanType()),
    ("Sunrise_Sunset", T.StringType()),
    ("Civil_Twilight", T.StringType()),
    ("Nautical_Twilight", T.StringType()),
    ("Astronomical_Twilight", T.StringType()),
]

REPORT_NAMES: list[str] = [name for name, _ in REPORT_COLUMNS]
REPORT_TYPES: dict[str, T.DataType] = dict(REPORT_COLUMNS)

# Landing time of a delivery; the one column the report table adds to the 46.
INGESTED_AT = "ingested_at"

REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_COLUMNS])
REPORT_TABLE_SCHEMA = T.StructType(
    list(REPORT_SCHEMA.fields) + [T.StructField(INGESTED_AT, T.TimestampNTZType(), True)]
)

LABEL_SOURCE = "Severity"
LABEL = "label"
ID = "ID"

# Severity runs 1..4; classifiers see it shifted to 0..3.
SEVERITY_MIN = 1
SEVERITY_MAX = 4
NUM_CLASSES = 4

# The thirteen road-feature flags; Turning_Loop is constant and never a feature.
ROAD_FLAGS = [
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway",
    "Roundabout", "Station", "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop",
]

# Weather readings; the first three are often missing and are filled with zero.
WEATHER_READINGS = [
    "Temperature_F", "Wind_Chill_F", "Humidity_pct", "Pressure_in",
    "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
]
ZERO_FILLED = ["Wind_Chill_F", "Wind_Speed_mph", "Precipitation_in"]

# String columns turned into category indexes, and the names of the indexed columns.
CATEGORY_OUTPUTS = {"Source": "SourceId", "Sunrise_Sunset": "DaytimeId", "State": "StateId"}

# Columns the study never uses, dropped when pruning the raw table.
UNUSED_COLUMNS = [
    "Source", "State", "Street", "City", "County", "Zipcode", "Country", "Timezone",
    "Airport_Code", "Sunrise_Sunset", "Civil_Twilight", "Nautical_Twilight",
    "Astronomical_Twilight", "End_Lat", "End_Lng", "Start_Time", "End_Time",
    "Weather_Timestamp", "Wind_Direction", "Turning_Loop", "Description",
    "Weather_Condition", INGESTED_AT,
]

# The 25 features of the cleaned table in feature-group order (source, road, location,
# environment, accident).  The feature_groups table is the authority; this is its default.
FEATURES_25 = [
    "SourceId",
    "Traffic_Signal", "Traffic_Calming", "Stop", "Station", "Roundabout", "Railway",
    "No_Exit", "Junction", "Give_Way", "Crossing", "Bump", "Amenity",
    "Start_Lat", "Start_Lng",
    "Temperature_F", "Wind_Chill_F", "Humidity_pct", "Pressure_in", "Visibility_mi",
    "Wind_Speed_mph", "Precipitation_in", "DaytimeId",
    "Distance_mi", "Duration",
]

# Continuous features: coordinates, weather readings, distance and duration.
CONTINUOUS_FEATURES = [
    "Start_Lat", "Start_Lng", "Temperature_F", "Wind_Chill_F", "Humidity_pct",
    "Pressure_in", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
    "Distance_mi", "Duration",
]

# Columns of a trial table, one row per fitted parameter set.
TRIAL_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("subset", T.StringType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("params", T.StringType()),
    T.StructField("train_f1", T.DoubleType()),
    T.StructField("test_f1", T.DoubleType()),
    T.StructField("train_accuracy", T.DoubleType()),
    T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("is_best", T.BooleanType()),
])
TRIAL_COLUMNS = [f.name for f in TRIAL_SCHEMA.fields]
