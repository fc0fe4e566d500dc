"""Schemas, readers, sinks and the shared work folder."""

from zonecast.sources.schemas import (
    DEMAND_REQUESTS,
    SURCHARGE_TRIPS,
    SURCHARGE_WEIGHTS,
    TABLE_SCHEMAS,
    TRIP_RECORDS,
)
from zonecast.sources.sinks import (
    MODEL_SCHEMA,
    load_model,
    prediction_line,
    save_model,
    write_partitioned,
    write_prediction_lines,
)
from zonecast.sources.tables import read_table, register_views
from zonecast.sources.workspace import fingerprint, shared_root, table_path, work_path

__all__ = [
    "DEMAND_REQUESTS",
    "MODEL_SCHEMA",
    "SURCHARGE_TRIPS",
    "SURCHARGE_WEIGHTS",
    "TABLE_SCHEMAS",
    "TRIP_RECORDS",
    "fingerprint",
    "load_model",
    "prediction_line",
    "read_table",
    "register_views",
    "save_model",
    "shared_root",
    "table_path",
    "work_path",
    "write_partitioned",
    "write_prediction_lines",
]
