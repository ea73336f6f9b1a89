"""Central schema definitions for all stored tables and messages.

All timestamps are timezone-naive and represent UTC.
"""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(base: StructType | None = None, **columns: DataType) -> StructType:
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


CAR_MODELS = _build_schema(model_id=_LONG, car_brand=_TEXT, car_model=_TEXT)
CAR_COLORS = _build_schema(color_id=_LONG, color_name=_TEXT)
CARS = _build_schema(car_id=_LONG, driver_id=_LONG, model_id=_LONG, color_id=_LONG)
CAR_SNAPSHOTS = _build_schema(CARS, loaded_at=_TIME)
READINGS = _build_schema(
    reading_id=_LONG,
    event_id=_TEXT,
    event_time=_TIME,
    car_id=_LONG,
    speed=_INT,
    rpm=_INT,
    gear=_INT,
    received_at=_TIME,
)

LOGGER_READINGS = StructType([field for field in READINGS if field.name != "event_id"])

# Transport-independent schema of a broker record.
MESSAGES = _build_schema(message_id=_LONG, received_at=_TIME, payload=_TEXT)

# JSON payload schemas. Alerts use the same schema as enriched readings.
READING_PAYLOAD = _build_schema(
    event_id=_TEXT, event_time=_TEXT, car_id=_INT, speed=_INT, rpm=_INT, gear=_INT
)
ENRICHED_PAYLOAD = _build_schema(
    READING_PAYLOAD,
    driver_id=_TEXT,
    brand_name=_TEXT,
    model_name=_TEXT,
    color_name=_TEXT,
    expected_gear=_INT,
)

TABLES = {
    "car_models": CAR_MODELS,
    "car_colors": CAR_COLORS,
    "cars": CARS,
    "car_snapshots": CAR_SNAPSHOTS,
    "readings": READINGS,
    "logger_readings": LOGGER_READINGS,
    "sensor_messages": MESSAGES,
    "enriched_messages": MESSAGES,
    "alert_messages": MESSAGES,
}
READING_TABLES = ("readings", "logger_readings")
