"""Brute-force SQL statements of the segment jobs, used to test them.

They run on DuckDB over the input tables registered as views.  The snap is a
comparison of every event with every segment start, with no grid, so it
checks the grid plan of the Spark jobs.
"""

from __future__ import annotations


def _segments_cte(partition: str, order: str) -> str:
    return f"""
seg_raw AS (
  SELECT point_id AS segment_id, track_id, lat, lon, elevation AS e0,
         lead(lat) OVER w AS lat1, lead(lon) OVER w AS lon1, lead(elevation) OVER w AS e1,
         lead(lat, 2) OVER w AS lat2, lead(lon, 2) OVER w AS lon2
  FROM track_points
  WINDOW w AS ({partition} ORDER BY {order})
),
seg_a AS (
  SELECT *, least(sin(radians(lat1 - lat) / 2) * sin(radians(lat1 - lat) / 2)
               + cos(radians(lat)) * cos(radians(lat1))
                 * sin(radians(lon1 - lon) / 2) * sin(radians(lon1 - lon) / 2), 1.0) AS a
  FROM seg_raw WHERE lat1 IS NOT NULL
),
seg_l AS (SELECT *, 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS length_m FROM seg_a),
segments AS (
  SELECT segment_id, track_id, lat, lon, length_m,
         CASE WHEN length_m = 0 THEN 0.0
              WHEN e0 IS NULL OR e1 IS NULL OR isnan(e0) OR isnan(e1) THEN NULL
              ELSE (e1 - e0) / length_m END AS slope,
         CASE WHEN lat2 IS NULL THEN 0.0
              ELSE abs(atan2(lon2 - lon1, lat2 - lat1) - atan2(lon1 - lon, lat1 - lat)) END AS curvature
  FROM seg_l
)"""


SEGMENTS_CTE = _segments_cte("PARTITION BY track_id", "seq, point_id")

_REPORTS_CTE = """
reports AS (
  SELECT device_id, timestamp, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
         any_value(off_track) AS off_track
  FROM pings {where} GROUP BY device_id, timestamp
)"""

_EMERG_CTE = """
emerg AS (
  SELECT emergency_id, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
         any_value(emergency_type) AS emergency_type
  FROM emergencies {where} GROUP BY emergency_id
)"""

_EVENTS_CTE = """
ev AS (
  SELECT true AS is_ping, latitude, longitude, off_track, NULL::VARCHAR AS emergency_type
  FROM reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  UNION ALL
  SELECT false, latitude, longitude, NULL::BOOLEAN, emergency_type
  FROM emerg WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
evn AS (SELECT row_number() OVER () AS eid, * FROM ev),
snapped AS (
  SELECT eid, any_value(is_ping) AS is_ping, any_value(off_track) AS off_track,
         any_value(emergency_type) AS emergency_type,
         arg_min(s.segment_id, ((latitude - s.lat) * (latitude - s.lat)
                 + (longitude - s.lon) * (longitude - s.lon), s.segment_id)) AS segment_id
  FROM evn, segments s GROUP BY eid
),
stats AS (
  SELECT segment_id,
         count(*) FILTER (WHERE is_ping) AS density,
         avg(CASE WHEN is_ping THEN off_track::INT END) AS offtrack_rate,
         count(*) FILTER (WHERE NOT is_ping AND emergency_type = 'Stuck') AS n_stuck,
         count(*) FILTER (WHERE NOT is_ping AND emergency_type = 'SOS') AS n_sos
  FROM snapped GROUP BY segment_id
)"""

_FEATURES_SELECT = """
SELECT g.segment_id, g.track_id, g.lat, g.lon, g.length_m, g.slope, g.curvature,
       CAST(coalesce(t.density, 0) AS BIGINT) AS density,
       coalesce(t.offtrack_rate, 0.0) AS offtrack_rate,
       CASE WHEN coalesce(t.density, 0) > 0 THEN t.n_stuck / t.density ELSE 0.0 END AS stuck_rate,
       CASE WHEN coalesce(t.density, 0) > 0 THEN t.n_sos / t.density ELSE 0.0 END AS sos_rate
FROM segments g LEFT JOIN stats t USING (segment_id)"""


def _features(where: str = "") -> str:
    return ("WITH" + SEGMENTS_CTE + "," + _REPORTS_CTE.format(where=where) + ","
            + _EMERG_CTE.format(where=where) + "," + _EVENTS_CTE + _FEATURES_SELECT)


SEGMENT_FEATURES_SQL = _features()

_DAY = "WHERE timestamp >= TIMESTAMP '2025-11-12 00:00:00' AND timestamp < TIMESTAMP '2025-11-13 00:00:00'"
SEGMENT_FEATURES_FOR_DAY_SQL = _features(_DAY)

PREVIEW_SEGMENTS_SQL = SEGMENT_FEATURES_SQL + "\nORDER BY g.segment_id LIMIT 10"

BUILD_SEGMENTS_SQL = (
    "WITH" + SEGMENTS_CTE + "\nSELECT false AS bridged, segment_id, track_id, lat, lon, length_m, slope, curvature"
    " FROM segments\nUNION ALL\nSELECT * FROM (WITH"
    + _segments_cte("", "point_id")
    + "\nSELECT true AS bridged, segment_id, track_id, lat, lon, length_m, slope, curvature FROM segments)")

SNAP_PINGS_SQL = ("WITH" + SEGMENTS_CTE + "," + _REPORTS_CTE.format(where="") + """
SELECT r.device_id, r.timestamp,
       arg_min(s.segment_id, ((r.latitude - s.lat) * (r.latitude - s.lat)
               + (r.longitude - s.lon) * (r.longitude - s.lon), s.segment_id)) AS segment_id,
       min((r.latitude - s.lat) * (r.latitude - s.lat) + (r.longitude - s.lon) * (r.longitude - s.lon)) AS d2,
       any_value(r.off_track) AS off_track
FROM reports r, segments s
WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL
GROUP BY r.device_id, r.timestamp""")

TRAFFIC_STATS_SQL = ("WITH snap AS (" + SNAP_PINGS_SQL + """)
SELECT segment_id, count(*) AS density, avg(off_track::INT) AS offtrack_rate
FROM snap GROUP BY segment_id""")

EMERGENCY_RATES_SQL = ("WITH" + SEGMENTS_CTE + "," + _REPORTS_CTE.format(where="") + ","
                       + _EMERG_CTE.format(where="") + "," + _EVENTS_CTE + """
SELECT g.segment_id, CAST(coalesce(t.density, 0) AS BIGINT) AS density,
       CAST(coalesce(t.n_stuck, 0) AS BIGINT) AS n_stuck, CAST(coalesce(t.n_sos, 0) AS BIGINT) AS n_sos,
       CASE WHEN coalesce(t.density, 0) > 0 THEN t.n_stuck / t.density ELSE 0.0 END AS stuck_rate,
       CASE WHEN coalesce(t.density, 0) > 0 THEN t.n_sos / t.density ELSE 0.0 END AS sos_rate
FROM segments g LEFT JOIN stats t USING (segment_id)""")

_DAYS = "WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-11-11' AND DATE '2025-11-13'"
SEGMENT_FEATURES_FROM_TABLE_SQL = _features(_DAYS)

SEGMENT_FEATURES_WITH_NAMES_SQL = f"""SELECT segment_id, f.track_id, nullif(track, '') AS track,
       f.* EXCLUDE (segment_id, track_id)
FROM ({SEGMENT_FEATURES_SQL}) f JOIN track_points ON point_id = segment_id"""

TRAIL_SAFETY_REPORT_SQL = ("WITH" + SEGMENTS_CTE + "," + _REPORTS_CTE.format(where="") + ","
                           + _EMERG_CTE.format(where="") + "," + _EVENTS_CTE + """,
traffic AS (
  SELECT track_id, count(*) FILTER (WHERE is_ping) AS density, avg(CASE WHEN is_ping THEN off_track::INT END) AS off,
         count(*) FILTER (WHERE NOT is_ping AND emergency_type = 'Stuck') AS n_stuck,
         count(*) FILTER (WHERE NOT is_ping AND emergency_type = 'SOS') AS n_sos
  FROM snapped JOIN segments USING (segment_id) GROUP BY track_id),
shape AS (SELECT track_id, sum(length_m) AS length_m, sum(least(curvature, 2 * pi() - curvature)) AS turn_rad
          FROM segments GROUP BY track_id),
rises AS (SELECT track_id, elevation - lag(elevation) OVER (PARTITION BY track_id ORDER BY seq, point_id) AS d
          FROM track_points WHERE elevation IS NOT NULL AND NOT isnan(elevation)),
climb AS (SELECT track_id, sum(greatest(d, 0)) FILTER (WHERE d IS NOT NULL) AS ascent_m,
                 sum(greatest(-d, 0)) FILTER (WHERE d IS NOT NULL) AS descent_m FROM rises GROUP BY track_id)
SELECT t.track_id, coalesce(length_m, 0.0) AS length_m, ascent_m, descent_m, coalesce(turn_rad, 0.0) AS turn_rad,
       coalesce(density, 0) AS density, coalesce(off, 0.0) AS offtrack_rate,
       coalesce(n_stuck, 0) AS n_stuck, coalesce(n_sos, 0) AS n_sos
FROM (SELECT DISTINCT track_id FROM track_points) t LEFT JOIN shape USING (track_id)
LEFT JOIN traffic USING (track_id) LEFT JOIN climb USING (track_id)""")
