"""Reference SQL (DuckDB dialect) for visits, drivers, outages, trips and coverage, used to test them.

Written to be plain rather than fast: every fix meets every place of its company, every alarm
all earlier driver changes, and every moment all stretches of offline time.
"""

from __future__ import annotations

from uptrack.plans.reference_sql import BASE_CTES

PLACE_VISITS_SQL = BASE_CTES + """
, members AS (SELECT DISTINCT company_id, deviceid FROM dims),
fixes AS (
    SELECT f.*, row_number() OVER (PARTITION BY deviceid ORDER BY fixtime, id) AS seq
    FROM tc_positions f, period p
    WHERE f.valid AND CAST(f.fixtime AS DATE) BETWEEN p.first_day AND p.last_day
),
there AS (
    SELECT i.poi_id, i.company_id, f.deviceid, f.id, f.fixtime, f.seq
    FROM fixes f JOIN members m USING (deviceid) JOIN point_of_interest i USING (company_id)
    WHERE 2 * 6371000 * asin(sqrt(least(1.0,
        pow(sin(radians(i.latitude - f.latitude) / 2), 2)
        + cos(radians(f.latitude)) * cos(radians(i.latitude)) * pow(sin(radians(i.longitude - f.longitude) / 2), 2)
    ))) <= i.radius_m
),
runs AS (SELECT *, seq - row_number() OVER (PARTITION BY poi_id, deviceid ORDER BY seq) AS run FROM there)
SELECT poi_id, arg_min(id, seq) AS first_position_id, company_id, deviceid, min(fixtime) AS arrived_at,
       max(fixtime) AS last_seen_at, date_diff('second', min(fixtime), max(fixtime)) AS seconds, count(*) AS fixes
FROM runs GROUP BY poi_id, company_id, deviceid, run
"""

DRIVER_SAFETY_SQL = BASE_CTES + """
, changes AS (
    SELECT id, deviceid, servertime,
           CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
                     AND json_type(attributes, '$.driverUniqueId') = 'VARCHAR'
                THEN json_extract_string(attributes, '$.driverUniqueId') END AS driver_code
    FROM log WHERE type = 'driverChanged'
),
latest AS (
    SELECT h.id, h.deviceid, h.alarm_type, c.driver_code,
           row_number() OVER (PARTITION BY h.id ORDER BY c.servertime DESC NULLS LAST, c.id DESC) AS age
    FROM harsh h LEFT JOIN changes c ON c.deviceid = h.deviceid AND c.servertime <= h.servertime
),
drivers AS (SELECT *, row_number() OVER (PARTITION BY driver_code ORDER BY driver_id) AS k FROM company_drivers)
SELECT l.driver_code, d.driver_id, d.company_id, d.full_name, count(*) AS alarms,
       count(*) FILTER (WHERE alarm_type = 'hardAcceleration') AS hard_acceleration,
       count(*) FILTER (WHERE alarm_type = 'hardBraking') AS hard_braking,
       count(*) FILTER (WHERE alarm_type = 'hardCornering') AS hard_cornering,
       count(DISTINCT deviceid) AS devices
FROM latest l LEFT JOIN drivers d ON d.driver_code = l.driver_code AND d.k = 1
WHERE l.age = 1
GROUP BY ALL
"""

SIMULTANEOUS_OUTAGES_SQL = BASE_CTES + """
, members AS (SELECT DISTINCT company_id, deviceid FROM roster),
fleets AS (SELECT company_id, count(*) AS trackers FROM members GROUP BY company_id),
last_of_moment AS (SELECT deviceid, servertime AS since, arg_max(type, id) AS type FROM status GROUP BY ALL),
stretches AS (
    SELECT deviceid, type, since, lead(since) OVER (PARTITION BY deviceid ORDER BY since) AS until FROM last_of_moment
),
offline AS (
    SELECT m.company_id, s.since, coalesce(s.until, TIMESTAMP '9999-01-01') AS until
    FROM stretches s JOIN members m USING (deviceid) WHERE s.type = 'deviceUnknown'
),
moments AS (
    SELECT f.company_id, w.day, w.start_date AS at FROM fleets f, win w
    UNION
    SELECT o.company_id, w.day, o.since FROM offline o JOIN win w ON o.since BETWEEN w.start_date AND w.end_date
),
counted AS (
    SELECT m.company_id, m.day, m.at, count(o.since) AS n
    FROM moments m LEFT JOIN offline o ON o.company_id = m.company_id AND o.since <= m.at AND m.at < o.until
    GROUP BY ALL
),
spent AS (
    SELECT o.company_id, w.day, sum(date_diff('microsecond', greatest(o.since, w.start_date), least(o.until, w.end_date))) AS micros
    FROM offline o JOIN win w ON o.since < w.end_date AND o.until > w.start_date
    GROUP BY ALL
)
SELECT f.company_id, w.day, f.trackers,
       max(c.n) FILTER (WHERE c.at = w.start_date) AS offline_at_start, max(c.n) AS peak_offline,
       arg_min(c.at, struct_pack(less := -c.n, at := c.at)) AS peak_at,
       coalesce(max(s.micros), 0) / date_diff('microsecond', w.start_date, w.end_date) AS mean_offline
FROM fleets f CROSS JOIN win w
JOIN counted c ON c.company_id = f.company_id AND c.day = w.day
LEFT JOIN spent s ON s.company_id = f.company_id AND s.day = w.day
GROUP BY f.company_id, w.day, f.trackers, w.start_date, w.end_date
"""

OUTAGE_ALERTS_SQL = """
WITH events AS (SELECT DISTINCT id, type, eventtime, deviceid FROM tc_events WHERE eventtime >= TIMESTAMP '2026-10-01'),
status AS (
    SELECT *, lag(type) OVER (PARTITION BY deviceid ORDER BY eventtime, id) AS before
    FROM events WHERE type IN ('deviceOnline', 'deviceUnknown')
),
outages AS (
    SELECT u.id, u.deviceid, u.eventtime, (
        SELECT min(o.eventtime) FROM status o
        WHERE o.deviceid = u.deviceid AND o.type = 'deviceOnline'
          AND (o.eventtime > u.eventtime OR (o.eventtime = u.eventtime AND o.id > u.id))
    ) AS online_at
    FROM status u WHERE type = 'deviceUnknown' AND before IS DISTINCT FROM 'deviceUnknown'
)
SELECT id AS lost_event_id, deviceid, eventtime AS offline_since, eventtime + INTERVAL 60 MINUTE AS alert_at, online_at
FROM outages WHERE coalesce(online_at, (SELECT max(eventtime) FROM events)) >= eventtime + INTERVAL 60 MINUTE
"""

_FIXES = """
fixes AS (
    SELECT f.* FROM tc_positions f, period p
    WHERE f.valid AND CAST(f.fixtime AS DATE) BETWEEN p.first_day AND p.last_day
)
"""

TRIP_LOG_SQL = BASE_CTES + "," + _FIXES + """
, engine AS (
    SELECT id, deviceid, type, servertime, lag(type) OVER (PARTITION BY deviceid ORDER BY servertime, id) AS before
    FROM log WHERE type IN ('ignitionOn', 'ignitionOff')
),
starts AS (
    SELECT e.id, e.deviceid, e.servertime AS started_at, (
        SELECT min(o.servertime) FROM engine o
        WHERE o.deviceid = e.deviceid AND o.type = 'ignitionOff'
          AND (o.servertime > e.servertime OR (o.servertime = e.servertime AND o.id > e.id))
    ) AS ended_at
    FROM engine e WHERE type = 'ignitionOn' AND before IS DISTINCT FROM 'ignitionOn'
),
trips AS (SELECT *, coalesce(ended_at, (SELECT max(end_date) FROM win)) AS until FROM starts),
way AS (
    SELECT t.id AS trip, f.speed, f.latitude, f.longitude, lag(f.latitude) OVER w AS lat, lag(f.longitude) OVER w AS lon
    FROM trips t JOIN fixes f ON f.deviceid = t.deviceid AND f.fixtime BETWEEN t.started_at AND t.until
    WINDOW w AS (PARTITION BY t.id ORDER BY f.fixtime, f.id)
),
driven AS (
    SELECT trip, max(speed) AS max_speed, count(*) AS fixes, sum(2 * 6371000 * asin(sqrt(least(1.0,
        pow(sin(radians(latitude - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)
    )))) FILTER (WHERE lat IS NOT NULL) AS distance_m
    FROM way GROUP BY trip
)
SELECT t.id AS start_event_id, deviceid, started_at, ended_at, date_diff('second', started_at, until) AS seconds,
       coalesce(distance_m, 0) AS distance_m, max_speed, coalesce(fixes, 0) AS fixes
FROM trips t LEFT JOIN driven d ON d.trip = t.id
"""

COVERAGE_DEAD_ZONES_SQL = BASE_CTES + "," + _FIXES + """
, connection AS (
    SELECT id, deviceid, type, servertime, lag(type) OVER (PARTITION BY deviceid ORDER BY servertime, id) AS before
    FROM log WHERE type IN ('deviceOnline', 'deviceUnknown')
),
losses AS (
    SELECT c.id, c.deviceid, f.latitude, f.longitude,
           row_number() OVER (PARTITION BY c.id ORDER BY f.fixtime DESC NULLS LAST, f.id DESC) AS age
    FROM connection c LEFT JOIN fixes f
      ON f.deviceid = c.deviceid AND f.fixtime BETWEEN c.servertime - INTERVAL 60 MINUTE AND c.servertime
    WHERE c.type = 'deviceUnknown' AND c.before IS DISTINCT FROM 'deviceUnknown'
),
lost AS (
    SELECT CAST(floor(latitude * 10) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10) AS BIGINT) AS cell_lon,
           count(*) AS losses, count(DISTINCT deviceid) AS lost_trackers
    FROM losses WHERE age = 1 GROUP BY ALL
),
seen AS (
    SELECT CAST(floor(latitude * 10) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10) AS BIGINT) AS cell_lon,
           count(*) AS fixes, count(DISTINCT deviceid) AS trackers
    FROM fixes GROUP BY ALL
)
SELECT cell_lat, cell_lon, coalesce(losses, 0) AS losses, coalesce(lost_trackers, 0) AS lost_trackers,
       coalesce(fixes, 0) AS fixes, coalesce(trackers, 0) AS trackers, coalesce(losses, 0) / fixes AS loss_rate
FROM lost FULL JOIN seen USING (cell_lat, cell_lon)
"""

INSIGHT_SQL = {
    "point_of_interest_visits": PLACE_VISITS_SQL,
    "driver_safety_report": DRIVER_SAFETY_SQL,
    "simultaneous_outages": SIMULTANEOUS_OUTAGES_SQL,
    "trip_log": TRIP_LOG_SQL,
    "coverage_dead_zones": COVERAGE_DEAD_ZONES_SQL,
}
