"""Plain SQL statements of the event jobs, used to test them on DuckDB.

They follow the rules literally (global windows per device, nested NOT EXISTS
for distances) instead of the bucketed plans of the Spark jobs.
"""

from __future__ import annotations

_KEY = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_EPOCH = "CAST(date_diff('second', TIMESTAMP '1970-01-01 00:00:00', {c}) AS VARCHAR)"
_HAV = """(2 * 6371000.0 * atan2(sqrt(least(
  sin(radians({b_lat} - {a_lat}) / 2) * sin(radians({b_lat} - {a_lat}) / 2)
  + cos(radians({a_lat})) * cos(radians({b_lat})) * sin(radians({b_lon} - {a_lon}) / 2) * sin(radians({b_lon} - {a_lon}) / 2), 1.0)),
  sqrt(1 - least(
  sin(radians({b_lat} - {a_lat}) / 2) * sin(radians({b_lat} - {a_lat}) / 2)
  + cos(radians({a_lat})) * cos(radians({b_lat})) * sin(radians({b_lon} - {a_lon}) / 2) * sin(radians({b_lon} - {a_lon}) / 2), 1.0))))"""


def key(c: str) -> str:
    return _KEY.format(c=c)


def haversine(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    return _HAV.format(a_lat=a_lat, a_lon=a_lon, b_lat=b_lat, b_lon=b_lon)


REPORTS_CTE = """reports AS (
  SELECT device_id, timestamp, any_value(track_id) AS track_id, any_value(longitude) AS longitude,
         any_value(latitude) AS latitude, any_value(battery_level) AS battery_level,
         any_value(emergency_status) AS emergency_status, any_value(condition) AS condition,
         any_value(off_track) AS off_track, any_value(received_at) AS received_at
  FROM pings GROUP BY device_id, timestamp)"""

SAFE_CTE = f"""safe AS (
  SELECT lat AS wlat, lon AS wlon FROM waypoints
  WHERE {key('name')} LIKE '%basecamp%' OR {key('name')} LIKE '%pos%'
     OR {key('name')} LIKE '%camp%' OR {key('name')} LIKE '%puncak%')"""

OFFTRACK_ALERTS_SQL = f"""WITH {REPORTS_CTE},
g AS (
  SELECT device_id, timestamp, longitude, latitude, off_track,
         sum(CASE WHEN NOT off_track THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY timestamp
             ROWS UNBOUNDED PRECEDING) AS n_on
  FROM reports WHERE off_track IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY device_id, n_on ORDER BY timestamp) AS rn FROM g WHERE off_track),
trig AS (SELECT device_id, n_on, timestamp, longitude, latitude,
                'A-' || device_id || '-' || {_EPOCH.format(c='timestamp')} AS alert_id
         FROM p WHERE rn = 3)
SELECT alert_id, device_id, timestamp, longitude, latitude, 'triggered' AS status,
       NULL::TIMESTAMP AS resolved_timestamp, NULL::DOUBLE AS resolved_longitude, NULL::DOUBLE AS resolved_latitude
FROM trig
UNION ALL
SELECT t.alert_id, g.device_id, g.timestamp, g.longitude, g.latitude, 'resolved',
       g.timestamp, g.longitude, g.latitude
FROM g JOIN trig t ON g.device_id = t.device_id AND g.n_on - 1 = t.n_on
WHERE NOT g.off_track"""

STUCK_EVENTS_SQL = f"""WITH {REPORTS_CTE},
e AS (SELECT *, coalesce(off_track AND latitude IS NOT NULL AND longitude IS NOT NULL, false) AS el FROM reports),
l AS (SELECT *, lag(el) OVER w AS pel, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM e WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)),
s AS (SELECT *, sum(CASE WHEN el AND (pel IS NULL OR NOT pel OR plat <> latitude OR plon <> longitude)
                    THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS run
      FROM l),
runs AS (SELECT device_id, run, min(timestamp) AS timestamp, arg_min(longitude, timestamp) AS longitude,
                arg_min(latitude, timestamp) AS latitude
         FROM s WHERE el GROUP BY device_id, run HAVING count(*) >= 20),
{SAFE_CTE}
SELECT 'E-STK-' || device_id || '-' || {_EPOCH.format(c='timestamp')} AS emergency_id, device_id, timestamp,
       longitude, latitude, 'Stuck' AS emergency_type, false AS resolved
FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM safe WHERE {haversine('r.latitude', 'r.longitude', 'wlat', 'wlon')} <= 30.0)"""

SOS_EVENTS_SQL = f"""WITH {REPORTS_CTE}
SELECT 'E-SOS-' || device_id || '-' || {_EPOCH.format(c='timestamp')} AS emergency_id, device_id, timestamp,
       longitude, latitude, 'SOS' AS emergency_type, false AS resolved
FROM reports WHERE emergency_status"""

WEATHER_PARTS_CTE = f"""w AS (
  SELECT day,
         CAST(split_part(trim(start_hm), ':', 1) AS INT) * 3600 + CAST(split_part(trim(start_hm), ':', 2) AS INT) * 60 AS s,
         CAST(split_part(trim(end_hm), ':', 1) AS INT) * 3600 + CAST(split_part(trim(end_hm), ':', 2) AS INT) * 60 AS e,
         {key('condition')} AS cond
  FROM weather),
parts AS (
  SELECT day, s, cond, s AS lo, CASE WHEN s > e THEN 86400 ELSE e END AS hi FROM w
  UNION ALL SELECT day, s, cond, 0, e FROM w WHERE s > e),
rw AS (
  SELECT r.device_id, r.timestamp, arg_min(p.cond, (p.s, p.cond)) AS weather
  FROM reports r JOIN parts p ON p.day = CAST(r.timestamp AS DATE)
   AND p.lo <= hour(r.timestamp) * 3600 + minute(r.timestamp) * 60 + second(r.timestamp)
   AND hour(r.timestamp) * 3600 + minute(r.timestamp) * 60 + second(r.timestamp) < p.hi
  GROUP BY r.device_id, r.timestamp)"""

ATTACH_WEATHER_SQL = f"""WITH {REPORTS_CTE}, {WEATHER_PARTS_CTE}
SELECT r.device_id, r.timestamp, coalesce(rw.weather, 'unknown') AS weather, {key('r.condition')} AS reported
FROM reports r LEFT JOIN rw USING (device_id, timestamp)"""

EXPECTED_PROGRESS_SQL = f"""WITH {REPORTS_CTE}, {WEATHER_PARTS_CTE},
f AS (
  SELECT r.device_id, r.timestamp, d.speed_m_s, d.start_dist_m,
         CASE coalesce(rw.weather, 'unknown')
           WHEN 'clear' THEN 1.0 WHEN 'cloudy' THEN 0.95 WHEN 'light_rain' THEN 0.85
           WHEN 'thunderstorm' THEN 0.6 WHEN 'cerah' THEN 1.0 WHEN 'berawan' THEN 1.0
           WHEN 'gerimis' THEN 0.75 WHEN 'hujan ringan' THEN 0.75 WHEN 'hujan deras' THEN 0.75
           WHEN 'badai petir' THEN 0.6 WHEN 'berkabut' THEN 0.5 ELSE 1.0 END AS factor
  FROM reports r JOIN devices d ON r.device_id = d.device_id AND d.speed_m_s > 0
  LEFT JOIN rw ON rw.device_id = r.device_id AND rw.timestamp = r.timestamp)
SELECT device_id, timestamp, factor,
       start_dist_m + sum(speed_m_s * factor * 60.0) OVER (PARTITION BY device_id ORDER BY timestamp
           ROWS UNBOUNDED PRECEDING) AS expected_m
FROM f"""

PING_COUNTS_SQL = """WITH per AS (SELECT device_id, timestamp, count(*) AS n FROM pings GROUP BY device_id, timestamp)
SELECT device_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_reports, CAST(1 AS BIGINT) AS n_devices
FROM per GROUP BY device_id
UNION ALL
SELECT NULL, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(count(DISTINCT device_id) AS BIGINT) FROM per"""

INGEST_PINGS_SQL = f"""WITH {REPORTS_CTE}
SELECT device_id, timestamp, track_id, longitude, latitude, battery_level, emergency_status,
       {key('condition')} AS condition, off_track, received_at, CAST(timestamp AS DATE) AS date
FROM reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

EMERGENCIES_CTE = """em AS (
  SELECT emergency_id, any_value(device_id) AS device_id, any_value(timestamp) AS timestamp,
         any_value(longitude) AS longitude, any_value(latitude) AS latitude,
         any_value(emergency_type) AS emergency_type, any_value(resolved) AS resolved
  FROM emergencies GROUP BY emergency_id)"""

INGEST_EMERGENCIES_SQL = f"""WITH {EMERGENCIES_CTE}
SELECT emergency_id, device_id, timestamp, longitude, latitude, emergency_type, resolved,
       EXISTS (SELECT 1 FROM devices d WHERE d.device_id = em.device_id) AS registered
FROM em"""

EMERGENCIES_OUTSIDE_SAFE_ZONES_SQL = f"""WITH {EMERGENCIES_CTE}, {SAFE_CTE}
SELECT emergency_id, device_id, timestamp, longitude, latitude, emergency_type FROM em
WHERE NOT EXISTS (SELECT 1 FROM safe WHERE {haversine('em.latitude', 'em.longitude', 'wlat', 'wlon')} <= 30.0)"""
