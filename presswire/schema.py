"""The 58-column event record layout, in export-file order.

Export files carry one event per line as 58 TAB-separated fields. The
typed event table keeps the same order; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ACTOR_FIELDS = [
    ("code", "string"),
    ("name", "string"),
    ("country_code", "string"),
    ("known_group_code", "string"),
    ("ethnic_code", "string"),
    ("religion1_code", "string"),
    ("religion2_code", "string"),
    ("type1_code", "string"),
    ("type2_code", "string"),
    ("type3_code", "string"),
]

_GEO_FIELDS = [
    ("type", "int"),
    ("name", "string"),
    ("country_code", "string"),
    ("adm1_code", "string"),
    ("lat", "double"),
    ("long", "double"),
    ("feature_id", "int"),
]


def _layout() -> list[tuple[str, str]]:
    cols = [
        ("global_event_id", "bigint"),
        ("day", "date"),
        ("month", "int"),
        ("year", "int"),
        ("frac_date", "double"),
    ]
    for actor in ("actor1", "actor2"):
        cols += [(f"{actor}_{name}", kind) for name, kind in _ACTOR_FIELDS]
    cols += [
        ("is_root", "boolean"),
        ("event_code", "string"),
        ("event_base_code", "string"),
        ("event_root_code", "string"),
        ("quad_class", "int"),
        ("goldstein", "double"),
        ("num_mentions", "int"),
        ("num_sources", "int"),
        ("num_articles", "int"),
        ("avg_tone", "double"),
    ]
    for geo in ("actor1_geo", "actor2_geo", "event_geo"):
        cols += [(f"{geo}_{name}", kind) for name, kind in _GEO_FIELDS]
    cols += [("date_added", "date"), ("source_url", "string")]
    return cols


#: (column name, Spark SQL type name) for the 58 event fields, in file order.
EVENT_LAYOUT: list[tuple[str, str]] = _layout()
EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_LAYOUT]
EVENT_WIDTH = len(EVENT_LAYOUT)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in EVENT_LAYOUT]
)

#: Raw export lines: one row per line of an export file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

assert EVENT_WIDTH == 58
