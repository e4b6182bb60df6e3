-- What the registry, its views and the jobs on readings return, in DuckDB's dialect. Tests compare the Spark jobs with it.
-- Tables: the stored ones, and accepted_rows: rule-checked snapshot rows with their place in load order (ord) and
-- whether the ledger marks their file processed. Point ids are left out.

CREATE VIEW registry AS
SELECT station_id, arg_max(name, ord) AS name, arg_max(cal_pm, ord) AS cal_pm, arg_max(abs_pm, ord) AS abs_pm,
       arg_max(latitude, ord) AS latitude, arg_max(longitude, ord) AS longitude, arg_min(district, ord) AS district,
       arg_min(freeway_id, ord) AS freeway_id, arg_min({'d': freeway_dir}, ord).d AS freeway_dir, arg_max(vdstype, ord) AS vdstype,
       min(version) AS first_version, max(version) AS last_version, count(DISTINCT version) AS n_versions
FROM accepted_rows GROUP BY station_id;

CREATE VIEW reparse_snapshots AS FROM registry;
CREATE VIEW latest_attributes AS SELECT station_id, name, cal_pm, abs_pm FROM registry;
CREATE VIEW carry_coordinates AS SELECT station_id, latitude, longitude FROM registry;
CREATE VIEW station_freeway AS SELECT station_id, freeway_id, freeway_dir FROM registry;
CREATE VIEW freeway_dimension AS SELECT DISTINCT freeway_id, CAST(freeway_id AS VARCHAR) AS name FROM accepted_rows;

CREATE VIEW type_names AS
FROM (VALUES ('CD', 'Collector/Distributor'), ('CH', 'Conventional Highway'), ('FF', 'Freeway-Freeway connector'),
             ('FR', 'Off Ramp'), ('HV', 'HOV'), ('ML', 'Mainline'), ('OR', 'On Ramp')) AS t (id, description);

CREATE VIEW station_type AS
SELECT station_id, vdstype, description FROM registry JOIN type_names ON id = vdstype;

CREATE VIEW station_type_codes AS
FROM station_types UNION ALL SELECT * FROM type_names WHERE id NOT IN (SELECT id FROM station_types);

CREATE VIEW new_stations AS
SELECT station_id, min(version) AS first_version, arg_min(name, ord) AS name, arg_min(district, ord) AS district,
       arg_min(vdstype, ord) AS vdstype
FROM accepted_rows GROUP BY station_id HAVING NOT bool_or(processed);

CREATE VIEW registry_as_of AS
SELECT station_id, arg_max(name, ord) AS name, arg_max(cal_pm, ord) AS cal_pm, arg_max(abs_pm, ord) AS abs_pm,
       arg_max(latitude, ord) AS latitude, arg_max(longitude, ord) AS longitude, arg_min(district, ord) AS district,
       arg_min(freeway_id, ord) AS freeway_id, arg_min({'d': freeway_dir}, ord).d AS freeway_dir, arg_max(vdstype, ord) AS vdstype,
       min(version) AS first_version, max(version) AS last_version, count(DISTINCT version) AS n_versions
FROM accepted_rows WHERE version <= DATE '2014-06-30' GROUP BY station_id;

CREATE VIEW versions AS
SELECT station_id, version, unnest(arg_min({'lanes': lanes, 'segment_length': segment_length}, ord))
FROM accepted_rows GROUP BY station_id, version;

CREATE VIEW points AS
WITH carried AS (
    SELECT station_id, ord, last_value(longitude IGNORE NULLS) OVER w AS lon, last_value(latitude IGNORE NULLS) OVER w AS lat
    FROM accepted_rows WINDOW w AS (PARTITION BY station_id ORDER BY ord)
)
SELECT station_id, CAST(arg_min(lon, ord) AS DOUBLE) AS x, CAST(arg_min(lat, ord) AS DOUBLE) AS y,
       'POINT(' || regexp_replace(CAST(x AS VARCHAR), '\.0$', '') || ' ' || regexp_replace(CAST(y AS VARCHAR), '\.0$', '') || ')' AS geom
FROM carried WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY station_id;

CREATE MACRO metres(lat1, lon1, lat2, lon2) AS 2 * 6371008.8 * asin(sqrt(
    sin(radians(lat2 - lat1) / 2) ** 2 + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2));

CREATE VIEW frozen_geometry_drift AS
SELECT station_id, x AS point_x, y AS point_y, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       metres(y, x, CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE)) AS distance_m
FROM points JOIN registry USING (station_id) WHERE CAST(latitude AS DOUBLE) <> y OR CAST(longitude AS DOUBLE) <> x;

CREATE VIEW corrected_station_points AS
WITH fixed AS (
    SELECT station_id, CAST(coalesce(c.longitude, r.longitude) AS DOUBLE) AS x, CAST(coalesce(c.latitude, r.latitude) AS DOUBLE) AS y
    FROM corrections c JOIN registry r USING (station_id) WHERE x IS NOT NULL AND y IS NOT NULL
), moved AS (
    SELECT station_id, x, y, TRUE AS corrected FROM fixed
    UNION ALL SELECT station_id, x, y, FALSE FROM points WHERE station_id NOT IN (SELECT station_id FROM fixed)
)
SELECT station_id, srid, x, y, corrected FROM moved, (VALUES (4269), (4326)) AS s (srid);

CREATE VIEW newest AS
SELECT district, max(version) AS newest FROM versions JOIN registry USING (station_id) GROUP BY district;

CREATE VIEW station_lifespans AS
SELECT station_id, district, first_version AS deployed, last_version AS latest_update, a.lanes AS deployed_lanes,
       a.segment_length AS deployed_length, b.lanes AS latest_lanes, b.segment_length AS latest_length
FROM registry r JOIN versions a USING (station_id) JOIN versions b USING (station_id)
WHERE a.version = r.first_version AND b.version = r.last_version;

CREATE VIEW district_station_counts AS
SELECT district, version, count(*) AS n_present, count(*) FILTER (version = first_version) AS n_first,
       count(*) FILTER (version = last_version AND version < newest) AS n_last
FROM versions JOIN registry USING (station_id) JOIN newest USING (district) GROUP BY district, version;

CREATE VIEW located_versions AS
SELECT r.station_id AS id, name, cal_pm, abs_pm, latitude, longitude, lanes, segment_length, version, freeway_id, freeway_dir, vdstype,
       district, geom, TRY_CAST(regexp_replace(cal_pm, '[^0-9.^]', '', 'g') AS DECIMAL(12, 3)) AS cal_pm_numeric, last_version, newest
FROM registry r JOIN versions USING (station_id) JOIN points USING (station_id) JOIN newest USING (district);

CREATE VIEW current_stations AS SELECT * EXCLUDE (last_version, newest) FROM located_versions WHERE version = newest;
CREATE VIEW latest_stations AS SELECT * EXCLUDE (last_version, newest) FROM located_versions WHERE version = last_version;
CREATE VIEW current_stations_ts AS SELECT * EXCLUDE (version, cal_pm_numeric), version AS version_ts FROM current_stations;
CREATE VIEW distinct_facilities AS SELECT DISTINCT freeway_id, freeway_dir FROM current_stations;
CREATE VIEW current_ordered AS
SELECT *, CASE WHEN freeway_dir IN ('N', 'E') THEN abs_pm ELSE -abs_pm END AS ord_pm FROM current_stations;

CREATE VIEW lives AS
SELECT r.station_id AS id, name, cal_pm, abs_pm, latitude, longitude, freeway_id, freeway_dir, vdstype, l.* EXCLUDE (station_id), geom,
       TRY_CAST(regexp_replace(cal_pm, '[^0-9.^]', '', 'g') AS DECIMAL(12, 3)) AS cal_pm_numeric, newest
FROM registry r JOIN station_lifespans l USING (station_id, district) JOIN newest USING (district) LEFT JOIN points USING (station_id);

CREATE VIEW active_stations AS SELECT * EXCLUDE (newest) FROM lives WHERE latest_update = newest;
CREATE VIEW retired_stations AS
SELECT * EXCLUDE (newest, latest_update, latest_lanes, latest_length), latest_lanes AS retired_lanes, latest_length AS retired_length,
       (SELECT min(v.version) FROM versions v JOIN registry r USING (station_id)
        WHERE r.district = lives.district AND v.version > lives.latest_update) AS retired
FROM lives WHERE latest_update < newest;

CREATE VIEW station_geoview AS
SELECT station_id AS id, f.* EXCLUDE (station_id), geom FROM flat_stations f JOIN points USING (station_id);
CREATE VIEW station_geoview_full AS
SELECT g.*, r.freeway_id, r.vdstype AS type_id, r.district AS district_id FROM station_geoview g JOIN registry r ON r.station_id = g.id;
CREATE VIEW stations_with_data AS
SELECT * EXCLUDE (freeway_id) FROM station_geoview_full WHERE id IN (SELECT station_id FROM has_data);

CREATE VIEW annual_mainline_vmt AS
WITH yearly AS (
    SELECT station_id AS vds_id, CAST(year(obs_day) AS INTEGER) AS obs_year, sum(truckcnt) AS trucks, sum(vehcnt) AS vehicles
    FROM daily_counts GROUP BY ALL
)
SELECT obs_year, trucks * CAST(length AS DOUBLE) AS annual_truck_vmt, vehicles * CAST(length AS DOUBLE) AS annual_veh_vmt, vds_id, name,
       type_id AS vdstype, district_id AS district, CAST(freeway_id AS VARCHAR) || freeway_dir AS facility, lanes, cal_pm, abs_pm, length,
       latitude, longitude, geom
FROM yearly JOIN station_geoview_full ON id = vds_id WHERE type_id = 'ML' AND trucks > 0 AND vehicles > 0;

CREATE VIEW vmt_by_facility_year AS
SELECT facility, obs_year, sum(annual_truck_vmt) AS truck_vmt, sum(annual_veh_vmt) AS veh_vmt, count(*) AS n_stations
FROM annual_mainline_vmt GROUP BY facility, obs_year;
CREATE VIEW vmt_by_district_year AS
SELECT district, obs_year, sum(annual_truck_vmt) AS truck_vmt, sum(annual_veh_vmt) AS veh_vmt, truck_vmt / nullif(veh_vmt, 0) AS truck_share
FROM annual_mainline_vmt GROUP BY district, obs_year;
CREATE VIEW top_stations_by_vmt AS
SELECT district, obs_year, row_number() OVER w AS rank, vds_id, annual_veh_vmt FROM annual_mainline_vmt
WHERE annual_veh_vmt IS NOT NULL WINDOW w AS (PARTITION BY district, obs_year ORDER BY annual_veh_vmt DESC, vds_id) QUALIFY rank <= 10;

CREATE VIEW readings_unknown_stations AS
SELECT station_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings WHERE station_id NOT IN (SELECT station_id FROM registry) GROUP BY station_id;
CREATE VIEW facility_hourly_volume AS
SELECT freeway_id, freeway_dir, date_trunc('hour', ts) AS hour_start,
       sum(list_sum([coalesce(n, 0) FOR n IN [n1, n2, n3, n4, n5, n6, n7, n8]])) AS volume,
       count(DISTINCT station_id) AS n_stations, count(*) AS n_readings
FROM readings JOIN registry USING (station_id) GROUP BY ALL;
CREATE VIEW approx_reporting_stations AS
SELECT district, CAST(ts AS DATE) AS obs_day, CAST(count(DISTINCT station_id) AS DOUBLE) AS stations_estimate, count(*) AS n_readings
FROM readings JOIN registry USING (station_id) GROUP BY ALL;

CREATE VIEW lane_speeds AS
SELECT station_id, ts, speed FROM (SELECT station_id, ts, unnest([s1, s2, s3, s4, s5, s6, s7, s8]) AS speed FROM monitor_readings)
WHERE speed IS NOT NULL AND NOT isnan(speed);

-- The value at rank ceil(p * n / 100) of an ascending list.
CREATE MACRO percentile(speeds, p) AS list_sort(speeds)[(p * len(speeds) + 99) // 100];

CREATE VIEW station_speed_profile AS
WITH free AS (SELECT station_id, percentile(list(speed), 85) AS free_speed FROM lane_speeds GROUP BY station_id)
SELECT station_id, isodow(ts) AS day_of_week, hour(ts) AS hour_of_day, count(*) AS n_speeds, percentile(list(speed), 50) AS typical_speed,
       percentile(list(speed), 15) AS slow_speed, free_speed,
       CASE WHEN free_speed <> 0 THEN 1 - typical_speed / free_speed END AS slowdown
FROM lane_speeds JOIN free USING (station_id) GROUP BY station_id, day_of_week, hour_of_day, free_speed;

CREATE VIEW corridor_bottlenecks AS
WITH medians AS (
    SELECT station_id AS id, hour(ts) AS hour_of_day, percentile(list(speed), 50) AS speed FROM lane_speeds WHERE isodow(ts) <= 5 GROUP BY ALL
), corridor AS (
    SELECT id, freeway_id, freeway_dir, lead(id) OVER w AS downstream_id, lead(ord_pm) OVER w - ord_pm AS gap_miles FROM current_ordered
    WHERE vdstype = 'ML' AND id IN (SELECT id FROM medians) WINDOW w AS (PARTITION BY freeway_id, freeway_dir ORDER BY ord_pm, id)
)
SELECT c.id, m.hour_of_day, freeway_id, freeway_dir, m.speed, downstream_id, gap_miles, d.speed AS downstream_speed,
       coalesce(m.speed < 40 AND d.speed >= 55, FALSE) AS bottleneck
FROM corridor c JOIN medians m USING (id) LEFT JOIN medians d ON d.id = downstream_id AND d.hour_of_day = m.hour_of_day;

CREATE VIEW monthly_facility_delay AS
WITH lanes AS (
    SELECT station_id, ts, unnest([n1, n2, n3, n4, n5, n6, n7, n8]) AS n, unnest([s1, s2, s3, s4, s5, s6, s7, s8]) AS s FROM readings
), counting AS (
    SELECT l.station_id, l.ts, l.n, l.s, CAST(v.segment_length AS DOUBLE) AS miles
    FROM lanes l ASOF JOIN versions v ON l.station_id = v.station_id AND l.ts >= v.version
    WHERE l.n > 0 AND l.s > 0 AND NOT isnan(l.s) AND v.segment_length IS NOT NULL
)
SELECT freeway_id, freeway_dir, CAST(date_trunc('month', ts) AS DATE) AS obs_month, sum(n * miles) AS veh_miles, sum(n * miles / s) AS veh_hours,
       sum(n * miles * greatest(1 / s - 1 / 60.0::DOUBLE, 0)) AS delay_hours, veh_miles / veh_hours AS mean_speed,
       count(DISTINCT station_id) AS n_stations
FROM counting JOIN registry USING (station_id) WHERE vdstype = 'ML' GROUP BY freeway_id, freeway_dir, obs_month;

CREATE VIEW stuck_loops AS
WITH lanes AS (
    SELECT station_id, ts, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS lane, unnest([n1, n2, n3, n4, n5, n6, n7, n8]) AS n FROM monitor_readings
), times AS (
    SELECT station_id, lane, ts, CASE WHEN min(n) = max(n) THEN min(n) END AS n FROM lanes WHERE n >= 0 GROUP BY ALL
), marked AS (
    SELECT *, coalesce(n <> lag(n) OVER w, TRUE) AS begins FROM times WINDOW w AS (PARTITION BY station_id, lane ORDER BY ts)
), periods AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY station_id, lane ORDER BY ts) AS period FROM marked
)
SELECT station_id, lane, min(n) AS stuck_count, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_times FROM periods
WHERE n IS NOT NULL GROUP BY station_id, lane, period HAVING n_times >= 12 AND last_ts - first_ts >= INTERVAL 24 HOUR;

CREATE VIEW refresh_flat_stations AS
WITH known AS (
    SELECT r.station_id, r.name, r.freeway_dir, v.lanes, v.segment_length AS length, r.cal_pm, r.abs_pm, r.latitude, r.longitude, r.last_version
    FROM registry r JOIN versions v ON v.station_id = r.station_id AND v.version = r.last_version
), merged AS (
    SELECT station_id, coalesce(k.name, f.name) AS name, coalesce(k.freeway_dir, f.freeway_dir) AS freeway_dir,
           coalesce(k.lanes, f.lanes) AS lanes, coalesce(k.length, f.length) AS length, coalesce(k.cal_pm, f.cal_pm) AS cal_pm,
           coalesce(k.abs_pm, f.abs_pm) AS abs_pm, coalesce(k.latitude, f.latitude) AS latitude, coalesce(k.longitude, f.longitude) AS longitude,
           k.last_version, k.station_id IS NOT NULL AS in_registry, f.station_id IS NOT NULL AS in_flat
    FROM known k FULL JOIN flat_stations f USING (station_id)
)
SELECT m.* EXCLUDE (last_version, in_registry, in_flat),
       CASE WHEN NOT in_registry THEN 'unknown' WHEN NOT in_flat THEN 'added'
            WHEN (m.name, m.freeway_dir, m.lanes, m.length, m.cal_pm, m.abs_pm, m.latitude, m.longitude)
                 IS NOT DISTINCT FROM (f.name, f.freeway_dir, f.lanes, f.length, f.cal_pm, f.abs_pm, f.latitude, f.longitude)
            THEN 'unchanged' ELSE 'updated' END AS change,
       CASE WHEN change IN ('added', 'updated') THEN last_version ELSE f.last_modified END AS last_modified
FROM merged m LEFT JOIN flat_stations f USING (station_id);
