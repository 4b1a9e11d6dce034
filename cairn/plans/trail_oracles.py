"""Plain SQL statements of the trail jobs, used to test them on DuckDB.

Nearest-vertex and distance searches compare all pairs here, which is fine for
test-sized tables and checks the banded and cell-based plans of the jobs.
"""

from __future__ import annotations

from cairn.plans.event_oracles import EXPECTED_PROGRESS_SQL, haversine, key
from cairn.sources.tables import SCHEMAS

CUM_CTE = f"""lagged AS (
  SELECT point_id, track_id, track, seq, lat, lon, elevation,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM track_points WINDOW w AS (PARTITION BY track_id ORDER BY seq, point_id)),
cum AS (
  SELECT *, coalesce(sum(CASE WHEN plat IS NULL THEN 0.0 ELSE {haversine('plat', 'plon', 'lat', 'lon')} END)
             OVER (PARTITION BY track_id ORDER BY seq, point_id ROWS UNBOUNDED PRECEDING), 0.0) AS cum_m,
         row_number() OVER (PARTITION BY track_id ORDER BY seq, point_id) - 1 AS pos
  FROM lagged)"""

CUMULATIVE_DISTANCE_SQL = f"WITH {CUM_CTE}\nSELECT point_id, track_id, seq, cum_m FROM cum"

TRAIL_SUMMARY_SQL = f"""WITH {CUM_CTE}
SELECT track_id, CAST(count(*) AS BIGINT) AS n_points, max(cum_m) AS length_m FROM cum GROUP BY track_id"""

PEAK_POINT_SQL = """SELECT point_id, track_id, lat, lon, elevation FROM track_points
ORDER BY lat DESC, point_id LIMIT 1"""

CUT_AT_SUMMIT_SQL = f"""WITH {CUM_CTE},
tgt AS (SELECT track_id, arg_max(point_id, (lat, -seq, -point_id)) AS t_id,
               arg_max(lat, (lat, -seq, -point_id)) AS t_lat, arg_max(lon, (lat, -seq, -point_id)) AS t_lon
        FROM track_points GROUP BY track_id),
c AS (SELECT cum.*, t_id, t_lat, t_lon, {haversine('lat', 'lon', 't_lat', 't_lon')} < 8.0 AS near
      FROM cum JOIN tgt USING (track_id)),
hit AS (SELECT track_id, min(pos) FILTER (WHERE near) AS hp FROM c GROUP BY track_id),
kept AS (SELECT c.* FROM c JOIN hit USING (track_id) WHERE hp IS NULL OR pos <= hp),
last AS (SELECT track_id, max(pos) AS lp, arg_max(lat, pos) AS llat, arg_max(lon, pos) AS llon,
                any_value(t_id) AS t_id, any_value(t_lat) AS t_lat, any_value(t_lon) AS t_lon
         FROM kept GROUP BY track_id)
SELECT track_id, CAST(pos AS INT) AS new_seq, point_id, lat, lon, false AS appended FROM kept
UNION ALL
SELECT track_id, CAST(lp + 1 AS INT), t_id, t_lat, t_lon, true FROM last WHERE llat <> t_lat OR llon <> t_lon"""

REVERSE_ROUTE_SQL = f"""WITH {CUM_CTE},
n AS (SELECT track_id, count(*) AS n FROM cum GROUP BY track_id),
p AS (SELECT cum.track_id, pos, point_id, n FROM cum JOIN n USING (track_id))
SELECT 'descent' AS mode, track_id, CAST(n - 1 - pos AS INT) AS step, point_id FROM p
UNION ALL SELECT 'round_trip', track_id, CAST(pos AS INT), point_id FROM p
UNION ALL SELECT 'round_trip', track_id, CAST(2 * (n - 1) - pos AS INT), point_id FROM p WHERE pos < n - 1"""

_BEARING = ("atan2(sin(radians({blon} - {alon})) * cos(radians({blat})), cos(radians({alat})) * sin(radians({blat}))"
            " - sin(radians({alat})) * cos(radians({blat})) * cos(radians({blon} - {alon})))")


def _dest(theta: str) -> tuple[str, str]:
    d = "(12.0 / 6378137.0)"
    p2 = f"asin(sin(radians(lat)) * cos({d}) + cos(radians(lat)) * sin({d}) * cos({theta}))"
    l2 = (f"radians(lon) + atan2(sin({theta}) * sin({d}) * cos(radians(lat)), "
          f"cos({d}) - sin(radians(lat)) * sin({p2}))")
    return f"degrees({p2})", f"degrees({l2})"


_LEFT = _dest("(theta - pi() / 2)")
_RIGHT = _dest("(theta + pi() / 2)")

OFFSET_TRAILS_SQL = f"""WITH nb AS (
  SELECT point_id, lat, lon, lead(lat) OVER w AS nlat, lead(lon) OVER w AS nlon,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM track_points WINDOW w AS (PARTITION BY track_id ORDER BY seq, point_id)),
t AS (SELECT point_id, lat, lon,
             CASE WHEN nlat IS NOT NULL THEN {_BEARING.format(alat='lat', alon='lon', blat='nlat', blon='nlon')}
                  WHEN plat IS NOT NULL THEN {_BEARING.format(alat='plat', alon='plon', blat='lat', blon='lon')}
                  ELSE 0.0 END AS theta FROM nb)
SELECT point_id, 'left' AS side, {_LEFT[0]} AS lat, {_LEFT[1]} AS lon FROM t
UNION ALL SELECT point_id, 'right', {_RIGHT[0]}, {_RIGHT[1]} FROM t"""

LOCATE_ALONG_SQL = f"""WITH {CUM_CTE},
names AS (SELECT track_id, min(track) AS track FROM track_points GROUP BY track_id),
keys AS (SELECT replace({key('track')}, ' ', '_') AS k, min(track_id) AS track_id FROM names GROUP BY 1),
steps AS (SELECT track_id, lat AS a_lat, lon AS a_lon, cum_m AS c0,
                 lead(lat) OVER w AS b_lat, lead(lon) OVER w AS b_lon, lead(cum_m) OVER w AS c1
          FROM cum WINDOW w AS (PARTITION BY track_id ORDER BY pos)),
ends AS (SELECT track_id, arg_min(lat, pos) AS f_lat, arg_min(lon, pos) AS f_lon,
                arg_max(lat, pos) AS l_lat, arg_max(lon, pos) AS l_lon, max(cum_m) AS total FROM cum GROUP BY track_id),
d AS (SELECT dv.device_id, dv.start_dist_m AS dist, k.track_id FROM devices dv LEFT JOIN keys k ON dv.trail = k.k),
mid AS (SELECT d.device_id, d.track_id,
               a_lat + (d.dist - c0) / (c1 - c0) * (b_lat - a_lat) AS lat,
               a_lon + (d.dist - c0) / (c1 - c0) * (b_lon - a_lon) AS lon
        FROM d JOIN ends e USING (track_id) JOIN steps s ON s.track_id = d.track_id
        WHERE d.dist > 0 AND d.dist <= e.total AND s.c1 IS NOT NULL AND s.c0 < d.dist AND d.dist <= s.c1)
SELECT * FROM mid
UNION ALL
SELECT d.device_id, d.track_id,
       CASE WHEN d.track_id IS NULL THEN NULL WHEN d.dist <= 0 THEN e.f_lat ELSE e.l_lat END,
       CASE WHEN d.track_id IS NULL THEN NULL WHEN d.dist <= 0 THEN e.f_lon ELSE e.l_lon END
FROM d LEFT JOIN ends e USING (track_id)
WHERE d.track_id IS NULL OR d.dist <= 0 OR d.dist > e.total"""

PROJECT_ON_TRAIL_SQL = f"""WITH {CUM_CTE},
starts AS (SELECT point_id AS segment_id, track_id, lat, lon FROM cum WHERE pos < (
             SELECT count(*) FROM track_points t2 WHERE t2.track_id = cum.track_id) - 1),
reports AS (SELECT device_id, timestamp, any_value(latitude) AS latitude, any_value(longitude) AS longitude
            FROM pings GROUP BY device_id, timestamp),
snap AS (SELECT r.device_id, r.timestamp, any_value(r.latitude) AS latitude, any_value(r.longitude) AS longitude,
                arg_min(s.track_id, ((r.latitude - s.lat) * (r.latitude - s.lat)
                        + (r.longitude - s.lon) * (r.longitude - s.lon), s.segment_id)) AS track_id
         FROM reports r, starts s WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL
         GROUP BY r.device_id, r.timestamp)
SELECT sn.device_id, sn.timestamp, sn.track_id,
       arg_min(c.seq, ({haversine('sn.latitude', 'sn.longitude', 'c.lat', 'c.lon')}, c.seq, c.point_id)) AS seq,
       min({haversine('sn.latitude', 'sn.longitude', 'c.lat', 'c.lon')}) AS dist_m,
       arg_min(c.cum_m, ({haversine('sn.latitude', 'sn.longitude', 'c.lat', 'c.lon')}, c.seq, c.point_id)) AS cum_m
FROM snap sn JOIN cum c ON c.track_id = sn.track_id
GROUP BY sn.device_id, sn.timestamp, sn.track_id"""

POSTS_NEAR_TRAIL_SQL = f"""WITH w AS (SELECT wpt_id, lat AS wlat, lon AS wlon, {key('name')} AS k FROM waypoints),
near AS (SELECT DISTINCT p.track_id, w.wpt_id FROM track_points p JOIN w ON w.k LIKE '%pos %'
         AND {haversine('p.lat', 'p.lon', 'w.wlat', 'w.wlon')} <= 200.0),
lonely AS (SELECT DISTINCT track_id FROM track_points WHERE track_id NOT IN (SELECT track_id FROM near))
SELECT track_id, wpt_id, false AS fallback FROM near
UNION ALL SELECT l.track_id, w.wpt_id, true FROM lonely l, w WHERE w.k LIKE '%pos%'"""

TRAIL_BASECAMPS_SQL = f"""WITH {CUM_CTE},
camps AS (SELECT wpt_id, wpt_ord, {key('name')} AS k, lat AS c_lat, lon AS c_lon FROM waypoints
          WHERE {key('name')} LIKE '%basecamp%'),
names AS (SELECT track_id, min(track) AS track FROM track_points GROUP BY track_id),
words AS (SELECT track_id, CASE WHEN len(string_split_regex({key('track')}, '\\s+')) >= 2
                   THEN string_split_regex({key('track')}, '\\s+')[2] END AS word FROM names),
pick AS (SELECT w.track_id,
                coalesce((SELECT arg_min(c.wpt_id, (c.wpt_ord, c.wpt_id)) FROM camps c WHERE w.word IS NOT NULL
                           AND contains(c.k, w.word)),
                         (SELECT arg_min(c.wpt_id, (c.wpt_ord, c.wpt_id)) FROM camps c)) AS wpt_id
         FROM words w),
near AS (SELECT p.track_id, arg_min(cum.cum_m, ({haversine('cum.lat', 'cum.lon', 'c.c_lat', 'c.c_lon')}, cum.seq, cum.point_id)) AS start_m
         FROM pick p JOIN camps c ON c.wpt_id = p.wpt_id JOIN cum ON cum.track_id = p.track_id GROUP BY p.track_id)
SELECT p.track_id, p.wpt_id, coalesce(n.start_m, 0.0) AS start_m FROM pick p LEFT JOIN near n USING (track_id)"""

WAYPOINT_TAGS_SQL = f"""SELECT wpt_id,
  coalesce({key('name')} LIKE '%basecamp%', false) AS is_basecamp,
  coalesce({key('name')} LIKE '%pos %', false) AS is_post,
  coalesce({key('name')} LIKE '%basecamp%' OR {key('name')} LIKE '%pos%' OR {key('name')} LIKE '%camp%'
           OR {key('name')} LIKE '%puncak%', false) AS is_safe
FROM waypoints"""

FILTER_TRACKS_SQL = f"""WITH first3 AS (
  SELECT {key('track')} AS k FROM (SELECT track_id, min(track) AS track FROM track_points
                                   WHERE track IS NOT NULL GROUP BY track_id ORDER BY track_id LIMIT 3))
SELECT point_id, track_id, track, seq, lat, lon, elevation FROM track_points
WHERE {key('track')} IN (SELECT k FROM first3)"""

ELEVATION_ENRICHMENT_SQL = """WITH g AS (SELECT lat_e4, lon_e4, arg_min(elevation, cell_id) AS ge FROM elevation_cells
           WHERE elevation IS NOT NULL GROUP BY lat_e4, lon_e4),
p AS (SELECT *, CAST(round(lat * 10000) AS BIGINT) AS la, CAST(round(lon * 10000) AS BIGINT) AS lo,
             elevation IS NOT NULL AND NOT isnan(elevation) AS survey FROM track_points)
SELECT point_id, CASE WHEN survey THEN elevation ELSE ge END AS elevation,
       CASE WHEN survey THEN 'survey' WHEN ge IS NOT NULL THEN 'grid' END AS source
FROM p LEFT JOIN g ON g.lat_e4 = p.la AND g.lon_e4 = p.lo"""

DECODE_GEOMS_SQL = """WITH g AS (SELECT trail_id, geom, TRY_CAST(geom AS JSON) AS j FROM trail_geoms),
ok AS (SELECT trail_id, j FROM g WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'
       AND NOT EXISTS (SELECT 1 FROM unnest(CAST(j AS JSON[])) AS e(v)
                       WHERE json_type(v) <> 'OBJECT'
                          OR coalesce(json_type(v, '$.lat') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'), true)
                          OR coalesce(json_type(v, '$.lon') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'), true)))
SELECT trail_id, CAST(i - 1 AS INT) AS seq, CAST(json_extract(v, '$.lat') AS DOUBLE) AS lat,
       CAST(json_extract(v, '$.lon') AS DOUBLE) AS lon
FROM ok, unnest(CAST(j AS JSON[])) WITH ORDINALITY AS e(v, i)"""


def _profile_sql() -> str:
    duck_type = {"bigint": "bigint", "int": "int", "double": "double", "string": "string", "boolean": "boolean",
                 "date": "date", "timestamp_ntz": "timestamp_ntz"}
    parts = []
    for t, schema in SCHEMAS.items():
        for f in schema.fields:
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"'{duck_type[f.dataType.simpleString()]}' AS data_type, "
                         f"CAST(count(*) AS BIGINT) AS n_rows, CAST(count(\"{f.name}\") AS BIGINT) AS n_non_null FROM {t}")
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = _profile_sql()

EXPECTED_ARRIVALS_SQL = f"""WITH progress AS ({EXPECTED_PROGRESS_SQL}),
lengths AS ({TRAIL_SUMMARY_SQL}),
names AS (SELECT track_id, replace({key('min(track)')}, ' ', '_') AS trail FROM track_points GROUP BY track_id),
trails AS (SELECT trail, min(track_id) AS track_id FROM names GROUP BY trail)
SELECT d.device_id, t.track_id, any_value(length_m) AS length_m,
       min(timestamp) FILTER (WHERE expected_m >= length_m) AS arrived_at
FROM devices d LEFT JOIN trails t USING (trail) LEFT JOIN lengths l ON l.track_id = t.track_id
LEFT JOIN progress p ON p.device_id = d.device_id
WHERE d.speed_m_s > 0 GROUP BY d.device_id, t.track_id"""

ROUTE_PROFILES_SQL = f"""WITH names AS (
  SELECT track_id, lower(regexp_replace(min(track), '\\s+', '', 'g')) AS k FROM track_points GROUP BY track_id),
words AS (SELECT *, string_split_regex(trim(lower(keywords)), '\\s+') AS w FROM route_plans),
matched AS (
  SELECT route, part_ord, plan_id, reversed, (
    SELECT arg_min(track_id, (CASE WHEN k LIKE '%' || array_to_string(w, '%') || '%' THEN 1 ELSE 2 END, track_id))
    FROM names WHERE k IS NOT NULL AND len(list_filter(w, lambda x: NOT contains(k, x))) = 0) AS track_id
  FROM words),
filled AS (SELECT p.*, e.elevation AS el FROM track_points p JOIN ({ELEVATION_ENRICHMENT_SQL}) e USING (point_id)),
line AS (
  SELECT route, point_id, lat, lon, el AS elevation,
         row_number() OVER (PARTITION BY route ORDER BY part_ord, plan_id, CASE WHEN reversed THEN -seq ELSE seq END) - 1 AS route_seq
  FROM matched JOIN filled USING (track_id)
  WHERE route NOT IN (SELECT route FROM matched WHERE track_id IS NULL)),
steps AS (SELECT *, lag(lat) OVER r AS plat, lag(lon) OVER r AS plon FROM line WINDOW r AS (PARTITION BY route ORDER BY route_seq))
SELECT route, route_seq, point_id, lat, lon, elevation,
       sum(CASE WHEN plat IS NULL THEN 0.0 ELSE {haversine('plat', 'plon', 'lat', 'lon')} END)
         OVER (PARTITION BY route ORDER BY route_seq ROWS UNBOUNDED PRECEDING) AS cum_m
FROM steps"""
