"""Reference SQL (DuckDB dialect) for the read-only jobs, used to test them.

Every statement runs over the source tables registered as views under their own names and
covers the report days of ``FEED_PERIOD``. The SQL is written in a
different shape from the Spark plans (self-joins instead of ``lag``, ``rank()`` instead
of a running sum, per-row lookups instead of bucketed carry-forward) so that a shared
mistake is unlikely.

DuckDB notes: ``dayofweek`` gives Sunday = 0; ``date_diff('second', a, b)`` counts second
boundaries; ``//`` on integers truncates toward zero.
"""

from __future__ import annotations


# The report days that the queries below are compared on, and the one of the daily run.
FEED_PERIOD = "SELECT DATE '2026-10-01' AS first_day, DATE '2026-11-30' AS last_day"
LATEST_DAY_PERIOD = "SELECT DATE '2026-11-30' AS first_day, DATE '2026-11-30' AS last_day"

# Shared common table expressions: period, windows, event log, roster, analysis, report.
BASE_TEMPLATE = """
WITH
period AS (%PERIOD%),
settings AS (SELECT left(start_time, 8) AS st, left(end_time, 8) AS et FROM report_settings),
days AS (
    SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM period
),
win AS (
    SELECT day,
           CAST(CAST(day AS VARCHAR) || ' ' || st AS TIMESTAMP) AS start_date,
           CAST(CAST(day AS VARCHAR) || ' ' || et AS TIMESTAMP) AS end_date,
           CASE WHEN dayofweek(day) = 0 THEN 1 ELSE 0 END AS is_sunday
    FROM days, settings
),
ev AS (SELECT DISTINCT * FROM tc_events),
log AS (
    SELECT e.id, e.type, e.eventtime AS servertime, e.deviceid, e.positionid, e.geofenceid,
           e.attributes, e.maintenanceid, p.latitude AS event_latitude,
           p.longitude AS event_longitude, p.address, CAST(e.eventtime AS DATE) AS log_date
    FROM ev e
    JOIN win w ON CAST(e.eventtime AS DATE) = w.day
              AND e.eventtime >= w.start_date AND e.eventtime <= w.end_date
    LEFT JOIN tc_positions p ON p.id = e.positionid
),
alarms AS (
    SELECT *,
           CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
                     AND json_type(attributes, '$.alarm') = 'VARCHAR'
                THEN json_extract_string(attributes, '$.alarm') END AS alarm_type
    FROM log WHERE type = 'alarm'
),
roster AS (
    SELECT DISTINCT v.company_id, v.zone, m.deviceid
    FROM device_vehicle_map m
    JOIN company_vehicles_new v ON v.vehicle_id = m.vehicleid
    WHERE m.deviceid IN (SELECT id FROM devices)
      AND v.company_id IN (SELECT company_id FROM active_companies WHERE company_status = 1)
),
status AS (
    SELECT id, deviceid, type, servertime, CAST(servertime AS DATE) AS day
    FROM log WHERE type IN ('deviceOnline', 'deviceUnknown')
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY deviceid, day ORDER BY servertime, id) AS seq,
           count(*) OVER (PARTITION BY deviceid, day) AS n_day
    FROM status
),
trans AS (
    SELECT a.id, a.deviceid, a.day, a.seq, a.type, a.servertime,
           b.type AS prev_type, b.servertime AS prev_servertime, a.seq = a.n_day AS is_last
    FROM ranked a
    LEFT JOIN ranked b ON b.deviceid = a.deviceid AND b.day = a.day AND b.seq = a.seq - 1
),
day_bounds AS (
    SELECT f.deviceid, f.day, f.type AS first_type, f.servertime AS first_time, f.id AS first_id,
           l.type AS last_type, l.servertime AS last_time, l.id AS last_id, f.n_day AS n_status
    FROM ranked f
    JOIN ranked l ON l.deviceid = f.deviceid AND l.day = f.day AND l.seq = l.n_day
    WHERE f.seq = 1
),
mids AS (
    SELECT deviceid, day, sum(date_diff('second', prev_servertime, servertime)) AS mid_gaps
    FROM trans WHERE type = 'deviceOnline' AND prev_type = 'deviceUnknown'
    GROUP BY deviceid, day
),
device_days AS (
    SELECT r.deviceid, w.day, w.start_date, w.end_date
    FROM (SELECT DISTINCT deviceid FROM roster) r CROSS JOIN win w
),
prior AS (
    SELECT deviceid, day, last_status, last_status_time, last_status_id FROM (
        SELECT d.deviceid, d.day, s.type AS last_status, s.servertime AS last_status_time,
               s.id AS last_status_id,
               row_number() OVER (PARTITION BY d.deviceid, d.day
                                  ORDER BY s.servertime DESC NULLS LAST, s.id DESC) AS rn
        FROM device_days d
        LEFT JOIN status s ON s.deviceid = d.deviceid AND s.servertime < d.start_date
    ) WHERE rn = 1
),
terms AS (
    SELECT d.deviceid, d.day, d.start_date,
           CAST(CASE WHEN b.first_type = 'deviceOnline' AND p.last_status = 'deviceUnknown'
                     THEN date_diff('second', d.start_date, b.first_time) ELSE 0 END AS BIGINT) AS head_gap,
           CAST(coalesce(m.mid_gaps, 0) AS BIGINT) AS mid_gaps,
           CAST(CASE WHEN b.last_type = 'deviceUnknown'
                     THEN date_diff('second', b.last_time, d.end_date) ELSE 0 END AS BIGINT) AS tail_gap,
           CAST(CASE WHEN b.deviceid IS NULL AND p.last_status = 'deviceUnknown'
                     THEN 86400 ELSE 0 END AS BIGINT) AS silent_day
    FROM device_days d
    LEFT JOIN day_bounds b ON b.deviceid = d.deviceid AND b.day = d.day
    LEFT JOIN mids m ON m.deviceid = d.deviceid AND m.day = d.day
    LEFT JOIN prior p ON p.deviceid = d.deviceid AND p.day = d.day
),
cuts AS (
    SELECT a.deviceid, w.day, count(DISTINCT a.id) AS n_power_cuts
    FROM alarms a JOIN win w ON a.servertime BETWEEN w.start_date AND w.end_date
    WHERE a.alarm_type = 'powerCut'
    GROUP BY a.deviceid, w.day
),
analysis AS (
    SELECT r.company_id, t.start_date AS report_date, r.deviceid, r.zone,
           CAST(t.head_gap + t.mid_gaps + t.tail_gap + t.silent_day AS BIGINT) AS offline_duration,
           CAST(CASE WHEN c.n_power_cuts > 0 THEN 1 ELSE 0 END AS INTEGER) AS power_cut
    FROM roster r
    JOIN terms t ON t.deviceid = r.deviceid
    LEFT JOIN cuts c ON c.deviceid = t.deviceid AND c.day = t.day
),
dims AS (
    SELECT DISTINCT m.deviceid, v.vehicle_id, v.company_id, v.registration_num,
           substring(v.zone, 1, 100) AS zone, substring(v.sub_zone, 1, 100) AS sub_zone,
           (SELECT min(z.vehicle_type) FROM vehicle_zones z WHERE z.vehicle_id = v.vehicle_id) AS vehicle_type
    FROM device_vehicle_map m
    JOIN company_vehicles_new v ON v.vehicle_id = m.vehicleid
    WHERE m.deviceid IN (SELECT id FROM devices)
),
pairs AS (
    SELECT a.company_id, a.report_date, a.deviceid, a.offline_duration, a.power_cut,
           d.vehicle_id, d.registration_num, d.zone, d.sub_zone, d.vehicle_type
    FROM analysis a JOIN dims d ON d.deviceid = a.deviceid AND d.company_id = a.company_id
),
outages AS (
    SELECT deviceid, count(*) FILTER (WHERE offline_duration = 86400) AS full_outage_rows
    FROM pairs GROUP BY deviceid
),
report AS (
    SELECT CAST(rank() OVER (ORDER BY p.registration_num ASC NULLS FIRST) AS BIGINT) AS cnt,
           p.report_date, p.registration_num, p.zone, p.sub_zone, p.vehicle_type,
           ((86400 - p.offline_duration) * 100000 // 86400) / 1000.0 AS visibility,
           (p.offline_duration * 100000 // 86400) / 1000.0 AS visibility_loss,
           p.offline_duration,
           CAST(year(p.report_date) AS INTEGER) AS year,
           CAST(month(p.report_date) AS INTEGER) AS month,
           CAST(day(p.report_date) AS INTEGER) AS day,
           CAST((day(p.report_date) + dayofweek(date_trunc('month', p.report_date)) - 1) // 7 + 1 AS INTEGER) AS week_num,
           CAST(CASE WHEN o.full_outage_rows >= 2 THEN o.full_outage_rows ELSE 0 END AS BIGINT) AS count,
           CASE WHEN dayofweek(p.report_date) = 0 THEN 'SUNDAYS' ELSE 'OTHER DAYS' END AS is_sunday,
           strftime(p.report_date, '%b') || '- wk:' ||
               CAST((day(p.report_date) + dayofweek(date_trunc('month', p.report_date)) - 1) // 7 + 1 AS VARCHAR) AS week_desc,
           p.company_id, p.deviceid, p.vehicle_id, p.power_cut
    FROM pairs p JOIN outages o ON o.deviceid = p.deviceid
),
harsh AS (
    SELECT id, type, servertime, deviceid, positionid, geofenceid, alarm_type,
           event_latitude AS latitude, event_longitude AS longitude, address,
           CAST(servertime AS DATE) AS report_date
    FROM alarms WHERE alarm_type IN ('hardAcceleration', 'hardBraking', 'hardCornering')
)
"""


def with_period(period_sql: str) -> str:
    """The shared CTEs over another report period (a SELECT of first_day, last_day)."""
    return BASE_TEMPLATE.replace("%PERIOD%", period_sql)


BASE_CTES = with_period(FEED_PERIOD)

REPORT_WINDOWS_SQL = BASE_CTES + "SELECT day, start_date, end_date, is_sunday FROM win"

WINDOW_EVENT_SCAN_SQL = BASE_CTES + """
SELECT e.* FROM tc_events e, period p, settings s
WHERE e.eventtime >= CAST(p.first_day AS TIMESTAMP)
  AND e.eventtime <= CAST(CAST(p.last_day AS VARCHAR) || ' ' || s.et AS TIMESTAMP)
"""

EVENT_LOG_SQL = BASE_CTES + "SELECT * FROM log"

ALARM_EVENTS_SQL = BASE_CTES + """
SELECT id, deviceid, servertime, alarm_type, CAST(servertime AS DATE) AS report_date,
       event_latitude, event_longitude
FROM alarms
"""

UNREADABLE_ALARMS_SQL = BASE_CTES + """
SELECT * FROM (
    SELECT id, deviceid, servertime, attributes,
           CASE WHEN attributes IS NULL THEN 'null_text'
                WHEN NOT json_valid(attributes) OR trim(attributes) = '' THEN 'not_json'
                WHEN json_type(attributes) <> 'OBJECT' THEN 'not_object'
                WHEN json_type(attributes, '$.alarm') IS NULL THEN 'no_alarm'
                WHEN json_type(attributes, '$.alarm') <> 'VARCHAR' THEN 'not_string'
           END AS reason
    FROM log WHERE type = 'alarm'
) WHERE reason IS NOT NULL
"""

FLEET_ROSTER_SQL = BASE_CTES + "SELECT company_id, zone, deviceid FROM roster"

DEVICE_DAY_SPINE_SQL = BASE_CTES + """
SELECT r.company_id, r.zone, r.deviceid, w.day, w.start_date, w.end_date FROM roster r CROSS JOIN win w
"""

REPORT_DIMENSIONS_SQL = BASE_CTES + "SELECT * FROM dims"

PENDING_COMPANY_DAYS_SQL = BASE_CTES + """
SELECT DISTINCT c.company_id, w.day
FROM active_companies c CROSS JOIN win w
WHERE c.company_status = 1
"""

NEWEST_PENDING_DAYS_SQL = BASE_CTES + """
SELECT day, start_date, end_date, is_sunday FROM win ORDER BY day DESC LIMIT 7
"""

STATUS_TRANSITIONS_SQL = BASE_CTES + "SELECT * FROM trans"

DEVICE_DAY_BOUNDS_SQL = BASE_CTES + "SELECT * FROM day_bounds"

OFFLINE_INTERVALS_SQL = BASE_CTES + """
SELECT id AS online_event_id, deviceid, day, prev_servertime AS offline_from,
       servertime AS online_at, date_diff('second', prev_servertime, servertime) AS seconds
FROM trans WHERE type = 'deviceOnline' AND prev_type = 'deviceUnknown'
"""

LAST_STATUS_BEFORE_SQL = BASE_CTES + "SELECT * FROM prior"

OFFLINE_TERMS_SQL = BASE_CTES + """
SELECT deviceid, day, head_gap, mid_gaps, tail_gap, silent_day,
       head_gap + mid_gaps + tail_gap + silent_day AS offline_duration
FROM terms
"""

POWER_CUT_FLAG_SQL = BASE_CTES + """
SELECT d.deviceid, d.day, CAST(CASE WHEN c.n_power_cuts > 0 THEN 1 ELSE 0 END AS INTEGER) AS power_cut,
       CAST(coalesce(c.n_power_cuts, 0) AS BIGINT) AS n_power_cuts
FROM device_days d LEFT JOIN cuts c ON c.deviceid = d.deviceid AND c.day = d.day
"""

VISIBILITY_LOSS_ANALYSIS_SQL = BASE_CTES + "SELECT * FROM analysis"

DEVICE_STATUS_AT_PERIOD_END_SQL = BASE_CTES + """
, moment AS (SELECT CAST(CAST(p.last_day AS VARCHAR) || ' ' || s.et AS TIMESTAMP) AS as_of FROM period p, settings s),
latest AS (
    SELECT e.deviceid, e.type, e.eventtime, e.id, m.as_of,
           row_number() OVER (PARTITION BY e.deviceid ORDER BY e.eventtime DESC, e.id DESC) AS rn
    FROM tc_events e, moment m
    WHERE e.type IN ('deviceOnline', 'deviceUnknown') AND e.eventtime <= m.as_of
)
SELECT deviceid, type AS status, eventtime AS since, id AS status_id,
       CAST(CASE WHEN type = 'deviceUnknown' THEN date_diff('second', eventtime, as_of) ELSE 0 END AS BIGINT) AS offline_seconds
FROM latest WHERE rn = 1
"""

VISIBILITY_PERCENT_SQL = BASE_CTES + """
SELECT company_id, zone, deviceid, report_date, offline_duration,
       ((86400 - offline_duration) * 100000 // 86400) / 1000.0 AS visibility,
       (offline_duration * 100000 // 86400) / 1000.0 AS visibility_loss
FROM analysis
"""

UPTIME_REPORT_SQL = BASE_CTES + """
SELECT cnt, report_date, registration_num, zone, sub_zone, vehicle_type, visibility,
       visibility_loss, offline_duration, year, month, day, week_num, count, is_sunday,
       week_desc, company_id
FROM report
"""

REGISTRATION_RANK_SQL = BASE_CTES + """
SELECT registration_num, count(*) AS report_rows, min(cnt) AS cnt FROM report GROUP BY registration_num
"""

REPEAT_OUTAGE_COUNT_SQL = BASE_CTES + """
SELECT deviceid, CAST(full_outage_rows AS BIGINT) AS full_outage_rows,
       CAST(CASE WHEN full_outage_rows >= 2 THEN full_outage_rows ELSE 0 END AS BIGINT) AS count
FROM outages
"""

HARSH_DRIVING_ROWS_SQL = BASE_CTES + "SELECT * FROM harsh"

COMPANY_DAILY_VISIBILITY_SQL = BASE_CTES + """
SELECT company_id, CAST(report_date AS DATE) AS day, count(*) AS device_rows,
       count(DISTINCT deviceid) AS devices, CAST(sum(offline_duration) AS BIGINT) AS offline_seconds,
       avg(((86400 - offline_duration) * 100000 // 86400) / 1000.0) AS mean_visibility,
       count(DISTINCT deviceid) FILTER (WHERE offline_duration = 86400) AS full_outage_devices,
       count(DISTINCT deviceid) FILTER (WHERE power_cut = 1) AS power_cut_devices
FROM analysis GROUP BY company_id, CAST(report_date AS DATE)
"""

ZONE_WEEKLY_VISIBILITY_SQL = BASE_CTES + """
SELECT company_id, zone, year, month, week_num, min(week_desc) AS week_desc, count(*) AS report_rows,
       avg(visibility) AS mean_visibility, min(visibility) AS min_visibility,
       CAST(sum(offline_duration) AS BIGINT) AS offline_seconds,
       count(*) FILTER (WHERE offline_duration = 86400) AS full_outage_rows,
       count(*) FILTER (WHERE is_sunday = 'SUNDAYS') AS sunday_rows
FROM report GROUP BY company_id, zone, year, month, week_num
"""

SUNDAY_VISIBILITY_SPLIT_SQL = BASE_CTES + """
SELECT company_id, is_sunday, count(*) AS report_rows,
       count(DISTINCT CAST(report_date AS DATE)) AS report_days, avg(visibility) AS mean_visibility,
       count(*) FILTER (WHERE offline_duration = 86400) AS full_outage_rows
FROM report GROUP BY company_id, is_sunday
"""

VEHICLE_UPTIME_SUMMARY_SQL = BASE_CTES + """
SELECT vehicle_id, company_id, registration_num,
       count(DISTINCT CAST(report_date AS DATE)) AS report_days,
       CAST(sum(offline_duration) AS BIGINT) AS offline_seconds,
       avg(((86400 - offline_duration) * 100000 // 86400) / 1000.0) AS mean_visibility,
       count(DISTINCT CAST(report_date AS DATE)) FILTER (WHERE offline_duration = 86400) AS full_outage_days,
       count(DISTINCT CAST(report_date AS DATE)) FILTER (WHERE power_cut = 1) AS power_cut_days
FROM pairs GROUP BY vehicle_id, company_id, registration_num
"""

HARSH_DRIVING_DAILY_COUNTS_SQL = BASE_CTES + """
SELECT deviceid, report_date, alarm_type, count(*) AS events FROM harsh
GROUP BY deviceid, report_date, alarm_type
"""

HARSH_DRIVING_VEHICLE_WEEKLY_SQL = BASE_CTES + """
, paired AS (
    SELECT h.alarm_type, h.report_date, d.vehicle_id, d.company_id, d.registration_num
    FROM harsh h JOIN dims d ON d.deviceid = h.deviceid
)
SELECT vehicle_id, company_id, registration_num,
       CAST(year(report_date) AS INTEGER) AS year, CAST(month(report_date) AS INTEGER) AS month,
       CAST((day(report_date) + dayofweek(date_trunc('month', report_date)) - 1) // 7 + 1 AS INTEGER) AS week_num,
       count(*) FILTER (WHERE alarm_type = 'hardAcceleration') AS hard_acceleration,
       count(*) FILTER (WHERE alarm_type = 'hardBraking') AS hard_braking,
       count(*) FILTER (WHERE alarm_type = 'hardCornering') AS hard_cornering,
       count(*) AS total
FROM paired GROUP BY ALL
"""

ALARM_KIND_DAILY_COUNTS_SQL = BASE_CTES + """
SELECT CAST(servertime AS DATE) AS report_date, alarm_type, count(*) AS events,
       count(DISTINCT deviceid) AS devices
FROM alarms GROUP BY ALL
"""

EVENT_TYPE_DAILY_COUNTS_SQL = BASE_CTES + """
SELECT log_date, type, count(*) AS events, count(DISTINCT deviceid) AS devices,
       count(event_latitude) AS with_position
FROM log GROUP BY log_date, type
"""

FLEET_ROSTER_SUMMARY_SQL = BASE_CTES + """
SELECT r.company_id, r.zone, count(DISTINCT r.deviceid) AS roster_devices,
       count(DISTINCT r.deviceid) FILTER (WHERE r.deviceid NOT IN (SELECT deviceid FROM log)) AS silent_devices,
       count(DISTINCT r.deviceid) FILTER (WHERE r.deviceid IN (SELECT id FROM devices WHERE disabled)) AS disabled_devices
FROM roster r GROUP BY r.company_id, r.zone
"""

POWER_CUT_EVENTS_SQL = BASE_CTES + """
SELECT a.id, a.deviceid, a.servertime, CAST(a.servertime AS DATE) AS report_date,
       a.event_latitude, a.event_longitude, a.address, d.vehicle_id, d.company_id, d.registration_num
FROM alarms a LEFT JOIN dims d ON d.deviceid = a.deviceid
WHERE a.alarm_type = 'powerCut'
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT (type, eventtime, deviceid, positionid, geofenceid,
       attributes, maintenanceid)) = 1 AS identical,
       arg_max(deviceid, (eventtime, deviceid)) AS deviceid, max(eventtime) AS eventtime
FROM tc_events GROUP BY id HAVING count(*) > 1
"""

DANGLING_POSITION_REFS_SQL = """
SELECT DISTINCT e.id, e.deviceid, e.type, e.eventtime, e.positionid
FROM tc_events e
WHERE e.positionid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tc_positions p WHERE p.id = e.positionid)
"""

UNREGISTERED_EVENT_DEVICES_SQL = """
SELECT * FROM (
    SELECT e.deviceid,
           e.deviceid IN (SELECT id FROM devices) AS registered,
           e.deviceid IN (SELECT deviceid FROM device_vehicle_map) AS mapped,
           count(DISTINCT e.id) AS events, min(e.eventtime) AS first_eventtime,
           max(e.eventtime) AS last_eventtime
    FROM tc_events e GROUP BY e.deviceid
) WHERE NOT registered OR NOT mapped
"""

MAP_CONFLICTS_SQL = """
SELECT m.deviceid, count(*) AS map_rows, count(DISTINCT m.vehicleid) AS vehicles,
       count(*) - count(DISTINCT m.vehicleid) AS repeated_rows,
       count(DISTINCT v.vehicle_id) AS known_vehicles, count(DISTINCT v.company_id) AS companies
FROM device_vehicle_map m LEFT JOIN company_vehicles_new v ON v.vehicle_id = m.vehicleid
GROUP BY m.deviceid HAVING count(*) >= 2
"""

VEHICLE_TYPE_CONFLICTS_SQL = """
SELECT vehicle_id, count(*) AS type_rows, count(DISTINCT vehicle_type) AS distinct_types,
       min(vehicle_type) AS chosen_type
FROM vehicle_zones GROUP BY vehicle_id HAVING count(*) >= 2
"""

SILENT_ROSTER_DEVICES_SQL = BASE_CTES + """
SELECT r.deviceid, count(DISTINCT r.company_id) AS companies,
       (SELECT max(e.eventtime) FROM tc_events e, period p
        WHERE e.deviceid = r.deviceid AND e.eventtime < CAST(p.first_day AS TIMESTAMP)) AS last_event_before
FROM roster r
WHERE r.deviceid NOT IN (SELECT deviceid FROM log)
GROUP BY r.deviceid
"""

DAILY_RUN_ROW_COUNTS_SQL = with_period(LATEST_DAY_PERIOD) + """
SELECT 'lost_visibility_log' AS table_name, count(*) AS rows FROM log
UNION ALL SELECT 'visibility_loss_analysis', count(*) FROM analysis
UNION ALL SELECT 'tbl_visibility', count(*) FROM report
UNION ALL SELECT 'eco_driving', count(*) FROM harsh
"""

CURRENT_VEHICLE_ROSTER_SQL = "SELECT vehicle_id, company_id, registration_num, zone, sub_zone FROM company_vehicles_new"
DEVICE_VEHICLE_PAIRS_SQL = "SELECT deviceid, vehicleid FROM device_vehicle_map"
REGISTERED_DEVICES_SQL = "SELECT id, uniqueid, name, model, disabled FROM devices"

# Every date present in the feed, clock-fault dates included: what a stream covers.
ALL_DATES_PERIOD = "SELECT min(CAST(eventtime AS DATE)) AS first_day, max(CAST(eventtime AS DATE)) AS last_day FROM tc_events"
STREAMED_EVENT_LOG_SQL = with_period(ALL_DATES_PERIOD) + "SELECT * FROM log"
STREAMED_HARSH_DRIVING_SQL = with_period(ALL_DATES_PERIOD) + "SELECT * FROM harsh"

# Engine-on time: the same spell rules with ignitionOn opening and ignitionOff closing the
# state, measured for every device fitted in a vehicle.
IGNITION_CTES = (
    BASE_CTES.replace("'deviceUnknown'", "'ignitionOn'")
    .replace("'deviceOnline'", "'ignitionOff'")
    .replace(
        "(SELECT DISTINCT deviceid FROM roster) r CROSS JOIN win w",
        "(SELECT DISTINCT m.deviceid FROM device_vehicle_map m"
        " JOIN company_vehicles_new v ON v.vehicle_id = m.vehicleid"
        " WHERE m.deviceid IN (SELECT id FROM devices)) r CROSS JOIN win w",
    )
)
VEHICLE_UTILIZATION_SQL = IGNITION_CTES + """
, heard AS (
    SELECT deviceid, log_date AS day, count(DISTINCT id) FILTER (WHERE type = 'ignitionOn') AS trips
    FROM log GROUP BY deviceid, log_date
),
vehicle_days AS (
    SELECT d.vehicle_id, d.company_id, d.registration_num, t.day,
           CAST(max(CASE WHEN h.day IS NULL THEN 0 ELSE t.head_gap + t.mid_gaps + t.tail_gap + t.silent_day END) AS BIGINT)
               AS engine_on_seconds,
           CAST(coalesce(max(h.trips), 0) AS BIGINT) AS trips
    FROM terms t
    JOIN dims d ON d.deviceid = t.deviceid
    LEFT JOIN heard h ON h.deviceid = t.deviceid AND h.day = t.day
    GROUP BY ALL
)
SELECT vehicle_id, company_id, registration_num, day, engine_on_seconds,
       (engine_on_seconds * 100000 // 86400) / 1000.0 AS utilization, trips
FROM vehicle_days
"""

OUTAGE_STREAKS_SQL = BASE_CTES + """
, outage_days AS (
    SELECT DISTINCT deviceid, CAST(report_date AS DATE) AS day FROM analysis WHERE offline_duration = 86400
),
starts AS (
    SELECT o.deviceid, o.day FROM outage_days o
    WHERE NOT EXISTS (SELECT 1 FROM outage_days p WHERE p.deviceid = o.deviceid AND p.day = o.day - 1)
),
ends AS (
    SELECT o.deviceid, o.day FROM outage_days o
    WHERE NOT EXISTS (SELECT 1 FROM outage_days n WHERE n.deviceid = o.deviceid AND n.day = o.day + 1)
)
SELECT s.deviceid, s.day AS first_day, min(e.day) AS last_day, CAST(min(e.day) - s.day + 1 AS BIGINT) AS days
FROM starts s JOIN ends e ON e.deviceid = s.deviceid AND e.day >= s.day
GROUP BY s.deviceid, s.day
"""

LATE_ARRIVALS_SQL = BASE_CTES + """
SELECT l.log_date, count(*) AS events,
       CAST(count(*) FILTER (WHERE l.id > (SELECT min(n.id) FROM log n WHERE n.log_date = l.log_date + 1)) AS BIGINT) AS late_events
FROM log l GROUP BY l.log_date
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "report_windows": REPORT_WINDOWS_SQL,
    "source_scan": WINDOW_EVENT_SCAN_SQL,
    "ingest_events": EVENT_LOG_SQL,
    "merge_event_log": EVENT_LOG_SQL,
    "alarm_events": ALARM_EVENTS_SQL,
    "malformed_alarm_attributes": UNREADABLE_ALARMS_SQL,
    "fleet_roster": FLEET_ROSTER_SQL,
    "device_day_spine": DEVICE_DAY_SPINE_SQL,
    "report_dimensions": REPORT_DIMENSIONS_SQL,
    "pending_companies": PENDING_COMPANY_DAYS_SQL,
    "pending_windows": NEWEST_PENDING_DAYS_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "device_day_bounds": DEVICE_DAY_BOUNDS_SQL,
    "offline_intervals": OFFLINE_INTERVALS_SQL,
    "last_status_before": LAST_STATUS_BEFORE_SQL,
    "offline_terms": OFFLINE_TERMS_SQL,
    "power_cut_flag": POWER_CUT_FLAG_SQL,
    "visibility_loss_analysis": VISIBILITY_LOSS_ANALYSIS_SQL,
    "device_current_status": DEVICE_STATUS_AT_PERIOD_END_SQL,
    "visibility_percent": VISIBILITY_PERCENT_SQL,
    "visibility_report": UPTIME_REPORT_SQL,
    "registration_rank": REGISTRATION_RANK_SQL,
    "repeat_outage_count": REPEAT_OUTAGE_COUNT_SQL,
    "eco_driving_report": HARSH_DRIVING_ROWS_SQL,
    "incremental_append": HARSH_DRIVING_ROWS_SQL,
    "company_daily_visibility": COMPANY_DAILY_VISIBILITY_SQL,
    "zone_weekly_visibility": ZONE_WEEKLY_VISIBILITY_SQL,
    "sunday_visibility_split": SUNDAY_VISIBILITY_SPLIT_SQL,
    "vehicle_uptime_summary": VEHICLE_UPTIME_SUMMARY_SQL,
    "harsh_driving_daily_counts": HARSH_DRIVING_DAILY_COUNTS_SQL,
    "harsh_driving_vehicle_weekly": HARSH_DRIVING_VEHICLE_WEEKLY_SQL,
    "alarm_kind_daily_counts": ALARM_KIND_DAILY_COUNTS_SQL,
    "event_type_daily_counts": EVENT_TYPE_DAILY_COUNTS_SQL,
    "fleet_roster_summary": FLEET_ROSTER_SUMMARY_SQL,
    "power_cut_events": POWER_CUT_EVENTS_SQL,
    "duplicate_event_ids": DUPLICATE_EVENT_IDS_SQL,
    "dangling_position_refs": DANGLING_POSITION_REFS_SQL,
    "unregistered_event_devices": UNREGISTERED_EVENT_DEVICES_SQL,
    "map_conflicts": MAP_CONFLICTS_SQL,
    "vehicle_type_conflicts": VEHICLE_TYPE_CONFLICTS_SQL,
    "silent_roster_devices": SILENT_ROSTER_DEVICES_SQL,
    "daily_run": DAILY_RUN_ROW_COUNTS_SQL,
    "backfill_days": VISIBILITY_LOSS_ANALYSIS_SQL,
    "refresh_company_vehicle_new": CURRENT_VEHICLE_ROSTER_SQL,
    "refresh_device_vehicle_map": DEVICE_VEHICLE_PAIRS_SQL,
    "refresh_devices": REGISTERED_DEVICES_SQL,
    "streaming_ingest_events": STREAMED_EVENT_LOG_SQL,
    "streaming_eco_driving": STREAMED_HARSH_DRIVING_SQL,
    "vehicle_utilization_report": VEHICLE_UTILIZATION_SQL,
    "outage_streaks": OUTAGE_STREAKS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
}
