"""Shared pieces of the DuckDB SQL that states what the jobs return.

DuckDB has no permissive JSON-to-struct reader, so decoding is spelled out
field by field: a field holds a value only when its JSON type fits, and any
field of the wrong type marks the message. Views carry the table names.
"""

from __future__ import annotations

INT_MIN, INT_MAX = -2147483648, 2147483647


def _int_field(name: str, path: str) -> tuple[str, str]:
    t = f"json_type(v, '{path}')"
    ok = (
        f"({t} IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(v, '{path}') AS HUGEINT) "
        f"BETWEEN {INT_MIN} AND {INT_MAX})"
    )
    value = f"CASE WHEN is_obj AND {ok} THEN CAST(json_extract_string(v, '{path}') AS INTEGER) END AS \"{name}\""
    bad = f"(is_obj AND {t} IS NOT NULL AND {t} <> 'NULL' AND NOT {ok})"
    return value, bad


def _double_field(name: str, path: str) -> tuple[str, str]:
    t = f"json_type(v, '{path}')"
    ok = f"({t} IN ('UBIGINT', 'BIGINT', 'DOUBLE'))"
    value = f"CASE WHEN is_obj AND {ok} THEN CAST(json_extract_string(v, '{path}') AS DOUBLE) END AS \"{name}\""
    bad = f"(is_obj AND {t} IS NOT NULL AND {t} <> 'NULL' AND NOT {ok})"
    return value, bad


def _string_field(name: str, path: str) -> tuple[str, str]:
    t = f"json_type(v, '{path}')"
    ok = f"({t} = 'VARCHAR')"
    value = f"CASE WHEN is_obj AND {ok} THEN json_extract_string(v, '{path}') END AS \"{name}\""
    bad = f"(is_obj AND {t} IS NOT NULL AND {t} <> 'NULL' AND NOT {ok})"
    return value, bad


def _pos_bad() -> str:
    t = "json_type(v, '$.pos')"
    return f"(is_obj AND {t} IS NOT NULL AND {t} <> 'NULL' AND {t} <> 'OBJECT')"


def event_time_sql(ts: str) -> str:
    """Clock text to a UTC instant (TIMESTAMPTZ), as the jobs read it."""
    wire = (
        f"CASE WHEN regexp_full_match({ts}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime('20' || substr({ts}, 7, 2) || '-' || substr({ts}, 4, 2) || '-' || substr({ts}, 1, 2) "
        f"|| ' ' || substr({ts}, 10, 8), '%Y-%m-%d %H:%M:%S') END"
    )
    iso = (
        f"CASE WHEN regexp_full_match({ts}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
        f"([.][0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') "
        f"THEN date_trunc('second', timezone('UTC', TRY_CAST({ts} AS TIMESTAMPTZ))) END"
    )
    return f"timezone('UTC', coalesce({wire}, {iso}))"


def sector_sql(lat: str, lon: str) -> str:
    mid_lat = 48.82 + (48.89 - 48.82) / 2
    mid_lon = 2.28 + (2.39 - 2.28) / 2
    return (
        f"CASE WHEN {lat} IS NULL OR {lon} IS NULL THEN NULL "
        f"ELSE CAST(1 + CASE WHEN {lon} > {mid_lon!r}::DOUBLE THEN 1 ELSE 0 END "
        f"+ CASE WHEN {lat} > {mid_lat!r}::DOUBLE THEN 2 ELSE 0 END AS VARCHAR) END"
    )


def decoded_messages_sql(table: str, with_density: bool = False, keep_raw: bool = False) -> str:
    """SELECT giving one row per message of ``table``: seq, key text, the
    decoded fields, event_time and bad (a field of the wrong type)."""
    values, bads = [], []
    for name, kind in [
        ("id", "int"), ("timestamp", "str"), ("nbPeople", "int"), ("surface", "int"),
        ("speed", "int"), ("battery", "int"), ("temperature", "int"),
    ] + ([("density", "dbl")] if with_density else []):
        fn = {"int": _int_field, "str": _string_field, "dbl": _double_field}[kind]
        value, bad = fn(name, f"$.{name}")
        values.append(value)
        bads.append(bad)
    for name in ("lat", "lon"):
        value, bad = _double_field(name, f"$.pos.{name}")
        value = value.replace("WHEN is_obj AND", "WHEN is_obj AND json_type(v, '$.pos') = 'OBJECT' AND")
        bad = bad.replace("(is_obj AND", "(is_obj AND json_type(v, '$.pos') = 'OBJECT' AND")
        values.append(value)
        bads.append(bad)
    bads.append(_pos_bad())
    raw = ", raw_v AS raw" if keep_raw else ""
    return f"""
SELECT seq, key_text AS "key", {", ".join(values)},
       (NOT is_obj AND raw_v <> '') OR {" OR ".join(bads)} AS bad{raw}
FROM (
  SELECT seq, key_text, raw_v,
         CASE WHEN is_obj THEN j ELSE '{{}}' END AS v, is_obj
  FROM (
  SELECT seq, key_text, raw_v, j, coalesce(json_type(j) = 'OBJECT', false) AS is_obj
  FROM (
  SELECT seq, key_text, v AS raw_v, CASE WHEN json_valid(v) THEN v ELSE 'null' END AS j
  FROM (
    SELECT DISTINCT CAST("partition" AS BIGINT) * 1000000000000 + "offset" AS seq,
           decode("key") AS key_text, decode("value") AS v
    FROM {table}
  ) m
  ) jv
  ) ov
) o
"""


def decoded_reports_sql() -> str:
    """decode_reports' columns over report_messages."""
    return f"""
SELECT seq, id, "timestamp", lat, lon, "nbPeople", surface, speed, battery, temperature,
       event_time,
       bad OR id IS NULL OR event_time IS NULL OR lat IS NULL OR lon IS NULL
           OR "nbPeople" IS NULL OR surface IS NULL AS malformed
FROM (SELECT *, {event_time_sql('"timestamp"')} AS event_time
      FROM ({decoded_messages_sql('report_messages')}) d) e
"""


def archive_reports_sql() -> str:
    """Archive reports: non-null seq, one row per seq, with event_time,
    lat, lon and density."""
    return f"""
SELECT seq, id, "timestamp", pos.lat AS lat, pos.lon AS lon, "nbPeople", surface, speed,
       battery, temperature, {event_time_sql('"timestamp"')} AS event_time,
       CAST("nbPeople" AS DOUBLE) / NULLIF(surface, 0) AS density
FROM (SELECT DISTINCT * FROM report_archive WHERE seq IS NOT NULL) a
"""
