"""Plain-SQL statements of what the batch jobs return, for cross-checking.

Each constant is a self-contained DuckDB query over the tables registered as
views under their own names (``change_log``, ``probe_owner``, ...). They are
written independently of the Spark code, row by row and without any of its
helpers, so a test that compares the two catches a mistake in either.
"""

# Change records bound to the eight sighting columns, with a reject reason.
TYPED = """
parts AS (
  SELECT seq, topic, value, string_split(topic, '.') AS p FROM change_log
), cand AS (
  SELECT * FROM parts WHERE len(p) < 3 OR (p[2] = 'footfall' AND p[3] = 'data_detail')
), env AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                 THEN value::JSON END AS j
  FROM cand
), aft AS (
  SELECT *, CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN json_extract(j, '$.after') END AS a
  FROM env
), keyed AS (
  SELECT *, list_filter(
      list_transform(json_keys(a), lambda k: {'k': k, 'n': replace(replace(lower(k), '_', ''), '-', '')}),
      lambda e: e.n IN ('dataid', 'ranges', 'rssi0', 'dtime', 'intime', 'mmac', 'rid', 'mac')) AS b
  FROM aft
), raw AS (
  SELECT seq, topic, p, j, a,
    len(b) <> len(list_distinct(list_transform(b, lambda e: e.n))) AS collision,
    json_extract_string(a, '$."' || list_filter(b, lambda e: e.n = 'dataid')[1].k || '"') AS v_dataid,
    json_extract_string(a, '$."' || list_filter(b, lambda e: e.n = 'ranges')[1].k || '"') AS v_ranges,
    json_extract_string(a, '$."' || list_filter(b, lambda e: e.n = 'rssi0')[1].k || '"') AS v_rssi0,
    json_extract_string(a, '$."' || list_filter(b, lambda e: e.n = 'dtime')[1].k || '"') AS v_dtime,
    json_extract_string(a, '$."' || list_filter(b, lambda e: e.n = 'intime')[1].k || '"') AS v_intime,
    json_extract_string(a, '$."' || list_filter(b, lambda e: e.n = 'mmac')[1].k || '"') AS v_mmac,
    json_extract_string(a, '$."' || list_filter(b, lambda e: e.n = 'rid')[1].k || '"') AS v_rid,
    json_extract_string(a, '$."' || list_filter(b, lambda e: e.n = 'mac')[1].k || '"') AS v_mac
  FROM keyed
), nums AS (
  SELECT *,
    CASE WHEN regexp_full_match(v_dtime, '-?[0-9]+') THEN TRY_CAST(v_dtime AS BIGINT) END AS n_dtime,
    CASE WHEN regexp_full_match(v_intime, '-?[0-9]+') THEN TRY_CAST(v_intime AS BIGINT) END AS n_intime
  FROM raw
), reasons AS (
  SELECT *, CASE
      WHEN len(p) < 3 THEN 'bad_topic'
      WHEN j IS NULL THEN 'bad_json'
      WHEN a IS NULL THEN 'no_after'
      WHEN collision THEN 'key_collision'
      WHEN (v_dtime IS NOT NULL AND n_dtime IS NULL) OR (v_intime IS NOT NULL AND n_intime IS NULL) THEN 'bad_number'
      WHEN n_dtime IS NULL THEN 'null_dtime'
    END AS reject_reason
  FROM nums
), typed AS (
  SELECT seq, topic,
    CASE WHEN reject_reason IS NULL THEN v_dataid END AS dataid,
    CASE WHEN reject_reason IS NULL THEN v_ranges END AS ranges,
    CASE WHEN reject_reason IS NULL THEN v_rssi0 END AS rssi0,
    CASE WHEN reject_reason IS NULL THEN n_dtime END AS dtime,
    CASE WHEN reject_reason IS NULL THEN n_intime END AS in_time,
    CASE WHEN reject_reason IS NULL THEN v_mmac END AS mmac,
    CASE WHEN reject_reason IS NULL THEN v_rid END AS rid,
    CASE WHEN reject_reason IS NULL THEN v_mac END AS mac,
    reject_reason
  FROM reasons
), sighting AS (
  SELECT * FROM typed WHERE reject_reason IS NULL
), owner_last AS (
  SELECT mac, arg_max_null(proid, id) AS proid, true AS hit FROM probe_owner GROUP BY mac
), enriched AS (
  SELECT s.*, coalesce(o.hit, false) AS matched,
         CASE WHEN o.hit THEN o.proid ELSE '000' END AS proid
  FROM sighting s LEFT JOIN owner_last o ON s.mmac IS NOT DISTINCT FROM o.mac
)
"""

TYPED_DETAIL = f"""WITH {TYPED}
SELECT seq, dataid, ranges, rssi0, dtime, in_time, mmac, rid, mac, reject_reason FROM typed
"""

UV_BY_PROJECT_SECOND = f"""WITH {TYPED}
SELECT proid,
       count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END) AS total,
       dtime - ((dtime % 1000) + 1000) % 1000 AS start_time,
       dtime - ((dtime % 1000) + 1000) % 1000 + 1000 AS end_time
FROM enriched
WHERE NOT (matched AND proid IS NULL)
GROUP BY ALL
"""

# Window start on epoch milliseconds for size 1000 ms, offset 0.
_START_1S = "(dtime - ((dtime % 1000) + 1000) % 1000)"

TOPIC_ORIGIN = """
SELECT seq, topic,
       string_split(topic, '.')[2] AS db_name,
       string_split(topic, '.')[3] AS table_name
FROM change_log
"""

TABLE_SELECTION = """
SELECT seq, topic, value, captured_at FROM change_log
WHERE len(string_split(topic, '.')) >= 3
  AND string_split(topic, '.')[2] IN ('footfall')
  AND string_split(topic, '.')[2] || '.' || string_split(topic, '.')[3] IN ('footfall.data_detail')
"""

START_LATEST = """
SELECT seq, topic, value, captured_at FROM change_log
WHERE epoch_us(captured_at) > (SELECT (min(epoch_us(captured_at)) + max(epoch_us(captured_at))) // 2 FROM change_log)
"""

OP_TAGGING = """
SELECT seq,
  CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
            AND json_type(value, '$.op') = 'VARCHAR' THEN
    CASE json_extract_string(value, '$.op')
      WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'READ'
    END
  END AS op_name
FROM change_log
"""

REDELIVERED_RECORDS = """
SELECT seq, count(*) AS copies FROM change_log GROUP BY seq HAVING count(*) >= 2
"""

REJECT_SUMMARY = f"""WITH {TYPED}
SELECT topic, reject_reason, count(*) AS records FROM (
  SELECT topic, reject_reason FROM typed WHERE reject_reason IS NOT NULL
  UNION ALL
  SELECT topic, 'null_project' AS reject_reason FROM enriched WHERE matched AND proid IS NULL
) GROUP BY ALL
"""

ARRIVAL_LAG_BY_PROBE = f"""WITH {TYPED}, lagged AS (
  SELECT DISTINCT seq, mmac, in_time - dtime AS lag FROM sighting WHERE in_time IS NOT NULL
)
SELECT mmac, count(*) AS sightings, max(lag) AS max_lag_ms, avg(lag) AS avg_lag_ms,
       count(*) FILTER (WHERE lag > 1000) AS over_1s
FROM lagged GROUP BY mmac
"""

LATE_SIGHTINGS = f"""WITH {TYPED}, ordered AS (
  SELECT DISTINCT seq, dtime FROM sighting
), marked AS (
  SELECT seq, dtime,
         max(dtime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM ordered
)
SELECT seq, dtime, watermark FROM marked
WHERE watermark IS NOT NULL AND {_START_1S} + 1000 <= watermark
"""

PROBE_DEVICE_TRACE = f"""WITH {TYPED}, busiest AS (
  SELECT mmac FROM sighting WHERE mmac IS NOT NULL GROUP BY mmac ORDER BY count(*) DESC, mmac ASC LIMIT 1
)
SELECT seq, dataid, ranges, rssi0, dtime, in_time, mmac, rid, mac FROM sighting
WHERE mmac = (SELECT mmac FROM busiest)
"""

DIM_SNAPSHOT = """
SELECT mac, arg_max_null(proid, id) AS proid FROM probe_owner GROUP BY mac
"""

DIMENSION_CONFLICTS = """
SELECT mac, count(*) AS row_count, count(DISTINCT proid) AS projects,
       arg_max_null(proid, id) AS winning_proid
FROM probe_owner GROUP BY mac HAVING count(*) >= 2
"""

LOOKUP_DEFAULT = f"""WITH {TYPED}
SELECT seq, dataid, ranges, rssi0, dtime, in_time, mmac, rid, mac, proid, matched FROM enriched
"""

UNMATCHED_PROBES = f"""WITH {TYPED}
SELECT mmac, count(DISTINCT seq) AS sightings,
       count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END) AS devices
FROM enriched WHERE NOT matched GROUP BY mmac
"""

DIMENSION_SCAN = """
SELECT id, mac, proid, probe_name, installed_at FROM probe_owner
"""

CAMEL_COLUMNS = """
SELECT id, mac, proid, probe_name AS "probeName", installed_at AS "installedAt" FROM probe_owner
"""

CONFIG_INTERVALS = """
SELECT cfg_id, mmac, proid, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY mmac ORDER BY updated_at, cfg_id) AS valid_to
FROM probe_config
"""

_CONFIG_NOW = """
  SELECT mmac, proid FROM (
    SELECT mmac, proid,
           row_number() OVER (PARTITION BY mmac ORDER BY updated_at DESC, cfg_id DESC) AS rn
    FROM probe_config WHERE updated_at <= now()
  ) WHERE rn = 1
"""

CONFIG_AT_INSTANT = _CONFIG_NOW

DIMENSION_DISAGREEMENT = f"""WITH owner AS (
  SELECT mac, arg_max_null(proid, id) AS owner_proid FROM probe_owner GROUP BY mac
), cfg AS ({_CONFIG_NOW})
SELECT owner.mac, owner_proid, cfg.proid AS config_proid
FROM owner JOIN cfg ON owner.mac IS NOT DISTINCT FROM cfg.mmac
WHERE owner_proid IS DISTINCT FROM cfg.proid
"""

# Sightings keyed by the configuration in force at their arrival (in_time).
_AS_OF = """
, keyed_s AS (
  SELECT row_number() OVER () AS k, * FROM sighting
), as_of_cand AS (
  SELECT s.k, c.proid,
         row_number() OVER (PARTITION BY s.k ORDER BY c.updated_at DESC, c.cfg_id DESC) AS rn
  FROM keyed_s s JOIN probe_config c
    ON s.mmac IS NOT DISTINCT FROM c.mmac AND s.in_time IS NOT NULL
   AND epoch_us(c.updated_at) <= s.in_time * 1000
), as_of AS (
  SELECT s.*, c.k IS NOT NULL AS matched,
         CASE WHEN c.k IS NOT NULL THEN c.proid ELSE '000' END AS proid
  FROM keyed_s s LEFT JOIN (SELECT * FROM as_of_cand WHERE rn = 1) c ON s.k = c.k
)
"""

LOOKUP_REFRESH = f"""WITH {TYPED} {_AS_OF}
SELECT seq, mmac, in_time, proid, matched FROM as_of
"""

UV_REFRESHING_LOOKUP = f"""WITH {TYPED} {_AS_OF}
SELECT proid, count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END) AS total,
       {_START_1S} AS start_time, {_START_1S} + 1000 AS end_time
FROM as_of WHERE NOT (matched AND proid IS NULL)
GROUP BY ALL
"""

SOURCE_TIME_UTC = """
SELECT dataid, epoch_ms(timezone('Asia/Shanghai', create_time)) AS create_time_ms FROM detail_dump
"""

_OWNER = """
owner_hit AS (SELECT mac, arg_max_null(proid, id) AS proid, true AS hit FROM probe_owner GROUP BY mac)
"""

_COUNT_BY_PROJECT = f"""
SELECT proid, count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END) AS total,
       {_START_1S} AS start_time, {_START_1S} + 1000 AS end_time
FROM (
  SELECT u.mac, u.dtime, coalesce(o.hit, false) AS matched,
         CASE WHEN o.hit THEN o.proid ELSE '000' END AS proid
  FROM rows_in u LEFT JOIN owner_hit o ON u.mmac IS NOT DISTINCT FROM o.mac
) WHERE NOT (matched AND proid IS NULL)
GROUP BY ALL
"""

UV_BACKFILL_FROM_DUMP = f"""WITH {_OWNER}, rows_in AS (
  SELECT mmac, mac, dtime FROM detail_dump WHERE dtime IS NOT NULL
)
{_COUNT_BY_PROJECT}
"""

UV_DUMP_AND_LOG = f"""WITH {TYPED}, {_OWNER}, rows_in AS (
  SELECT mmac, mac, dtime FROM detail_dump WHERE dtime IS NOT NULL
  UNION ALL
  SELECT mmac, mac, dtime FROM sighting
)
{_COUNT_BY_PROJECT}
"""

# Current rows of the source table after applying the log in seq order.
_MIRROR = """
mparts AS (
  SELECT seq, value, string_split(topic, '.') AS p FROM change_log
), msel AS (
  SELECT seq, value FROM mparts WHERE len(p) >= 3 AND p[2] = 'footfall' AND p[3] = 'data_detail'
), menv AS (
  SELECT seq, value::JSON AS j FROM msel
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), mx AS (
  SELECT seq, CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS op,
         CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN json_extract(j, '$.after') END AS a,
         CASE WHEN json_type(j, '$.before') = 'OBJECT' THEN json_extract(j, '$.before') END AS b
  FROM menv
), mkeyed AS (
  SELECT *,
    list_filter(list_transform(json_keys(a), lambda k: {'k': k, 'n': replace(replace(lower(k), '_', ''), '-', '')}),
      lambda e: e.n IN ('dataid', 'ranges', 'rssi0', 'dtime', 'intime', 'mmac', 'rid', 'mac')) AS ab,
    list_filter(list_transform(json_keys(b), lambda k: {'k': k, 'n': replace(replace(lower(k), '_', ''), '-', '')}),
      lambda e: e.n IN ('dataid', 'ranges', 'rssi0', 'dtime', 'intime', 'mmac', 'rid', 'mac')) AS bb
  FROM mx
), mraw AS (
  SELECT seq, op, a, b,
    len(ab) <> len(list_distinct(list_transform(ab, lambda e: e.n))) AS a_collision,
    len(bb) <> len(list_distinct(list_transform(bb, lambda e: e.n))) AS b_collision,
    json_extract_string(b, '$."' || list_filter(bb, lambda e: e.n = 'dataid')[1].k || '"') AS b_dataid,
    json_extract_string(a, '$."' || list_filter(ab, lambda e: e.n = 'dataid')[1].k || '"') AS dataid,
    json_extract_string(a, '$."' || list_filter(ab, lambda e: e.n = 'ranges')[1].k || '"') AS ranges,
    json_extract_string(a, '$."' || list_filter(ab, lambda e: e.n = 'rssi0')[1].k || '"') AS rssi0,
    json_extract_string(a, '$."' || list_filter(ab, lambda e: e.n = 'dtime')[1].k || '"') AS v_dtime,
    json_extract_string(a, '$."' || list_filter(ab, lambda e: e.n = 'intime')[1].k || '"') AS v_intime,
    json_extract_string(a, '$."' || list_filter(ab, lambda e: e.n = 'mmac')[1].k || '"') AS mmac,
    json_extract_string(a, '$."' || list_filter(ab, lambda e: e.n = 'rid')[1].k || '"') AS rid,
    json_extract_string(a, '$."' || list_filter(ab, lambda e: e.n = 'mac')[1].k || '"') AS mac
  FROM mkeyed
), mnum AS (
  SELECT *,
    CASE WHEN regexp_full_match(v_dtime, '-?[0-9]+') THEN TRY_CAST(v_dtime AS BIGINT) END AS dtime,
    CASE WHEN regexp_full_match(v_intime, '-?[0-9]+') THEN TRY_CAST(v_intime AS BIGINT) END AS in_time
  FROM mraw
), events AS (
  SELECT dataid, seq, ranges, rssi0, dtime, in_time, mmac, rid, mac, false AS is_delete
  FROM mnum
  WHERE op IN ('c', 'u', 'r') AND a IS NOT NULL AND NOT a_collision AND dataid IS NOT NULL
    AND NOT (v_dtime IS NOT NULL AND dtime IS NULL) AND NOT (v_intime IS NOT NULL AND in_time IS NULL)
  UNION ALL
  SELECT b_dataid, seq, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true
  FROM mnum WHERE op = 'd' AND b IS NOT NULL AND NOT b_collision AND b_dataid IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY dataid ORDER BY seq DESC) AS rn FROM events
), mirror AS (
  SELECT dataid, ranges, rssi0, dtime, in_time, mmac, rid, mac, seq AS last_seq
  FROM latest WHERE rn = 1 AND NOT is_delete
)
"""

DETAIL_MIRROR = f"""WITH {_MIRROR}
SELECT * FROM mirror
"""

UV_OVER_CURRENT_ROWS = f"""WITH {_MIRROR}, {_OWNER}, rows_in AS (
  SELECT mmac, mac, dtime FROM mirror WHERE dtime IS NOT NULL
)
{_COUNT_BY_PROJECT}
"""


def _by_probe(time_col: str, size: int, offset: int, counted: str, name: str) -> str:
    start = f"({time_col} - ((({time_col} - {offset}) % {size}) + {size}) % {size})"
    return f"""WITH {TYPED}
SELECT mmac, {counted} AS {name}, {start} AS start_time, {start} + {size} AS end_time
FROM sighting WHERE {time_col} IS NOT NULL
GROUP BY ALL
"""


_DISTINCT_MAC = "count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END)"

UV_BY_PROBE_SECOND = _by_probe("dtime", 1000, 0, _DISTINCT_MAC, "total")
UV_BY_PROBE_ARRIVAL = _by_probe("in_time", 2000, 1000, _DISTINCT_MAC, "total")


def _with_line(sql: str) -> str:
    return f"""SELECT mmac, sightings, start_time, end_time,
       coalesce(mmac, 'null') || ' ' || CAST(sightings AS VARCHAR) AS line
FROM ({sql})
"""


SIGHTINGS_BY_PROBE_SECOND = _with_line(_by_probe("dtime", 1000, 0, "count(DISTINCT seq)", "sightings"))
SIGHTINGS_BY_PROBE_ARRIVAL = _with_line(_by_probe("in_time", 2000, 1000, "count(DISTINCT seq)", "sightings"))

UV_BY_PROJECT_OFFSET_WINDOW = f"""WITH {TYPED}
SELECT proid, {_DISTINCT_MAC} AS total,
       (dtime - (((dtime - 1000) % 2000) + 2000) % 2000) AS start_time,
       (dtime - (((dtime - 1000) % 2000) + 2000) % 2000) + 2000 AS end_time
FROM enriched WHERE NOT (matched AND proid IS NULL)
GROUP BY ALL
"""

UV_REPORT_LINES = f"""SELECT 'UvCount{{mmac=''' || proid || ''', total=' || CAST(total AS VARCHAR)
       || ', startTime=' || CAST(start_time AS VARCHAR) || ', endTime=' || CAST(end_time AS VARCHAR) || '}}' AS line
FROM ({UV_BY_PROJECT_SECOND})
"""

# Streaming forms, run over the whole log in one trigger.
CHANGE_LOG_INGEST_STREAM = TYPED_DETAIL

LOOKUP_LIVE_REFRESH = LOOKUP_REFRESH

UV_BY_PROJECT_STREAM = f"""WITH {TYPED}, counted AS (
  SELECT * FROM enriched WHERE NOT (matched AND proid IS NULL)
), windows AS (
  SELECT proid, {_DISTINCT_MAC} AS total, {_START_1S} AS start_time, {_START_1S} + 1000 AS end_time
  FROM counted GROUP BY ALL
)
SELECT * FROM windows WHERE end_time <= (SELECT max(dtime) FROM counted)
"""

UV_BY_PROJECT_MINUTE = f"""WITH {TYPED}
SELECT proid, {_DISTINCT_MAC} AS total,
       (dtime - ((dtime % 60000) + 60000) % 60000) AS start_time,
       (dtime - ((dtime % 60000) + 60000) % 60000) + 60000 AS end_time
FROM enriched WHERE NOT (matched AND proid IS NULL)
GROUP BY ALL
"""

STREAM_LOSS_BY_WINDOW = f"""WITH {TYPED}, counted AS (
  SELECT DISTINCT seq, dtime, proid, mac FROM enriched WHERE NOT (matched AND proid IS NULL)
), marked AS (
  SELECT *, max(dtime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM counted
), flagged AS (
  SELECT *, coalesce({_START_1S} + 1000 <= watermark, false) AS late FROM marked
)
SELECT proid, {_START_1S} AS start_time, {_START_1S} + 1000 AS end_time,
       {_DISTINCT_MAC} AS total,
       count(DISTINCT mac) FILTER (WHERE NOT late) + max(CASE WHEN mac IS NULL AND NOT late THEN 1 ELSE 0 END) AS on_time_total,
       count(*) FILTER (WHERE late) AS late_sightings
FROM flagged
GROUP BY ALL
"""

# Sightings of export and log, each once, with their project; and those of named devices that count.
_PLACED = f"""{TYPED}, moments AS (
  SELECT mmac, mac, dtime FROM detail_dump WHERE dtime IS NOT NULL
  UNION ALL
  SELECT mmac, mac, dtime FROM (SELECT DISTINCT seq, mmac, mac, dtime FROM sighting)
), placed AS (
  SELECT m.*, coalesce(o.hit, false) AS matched, CASE WHEN o.hit THEN o.proid ELSE '000' END AS proid
  FROM moments m LEFT JOIN owner_last o ON m.mmac IS NOT DISTINCT FROM o.mac
), seen AS (
  SELECT proid, mac, dtime FROM placed WHERE mac <> '' AND proid IS NOT NULL
)"""

DEVICE_VISITS = f"""WITH {_PLACED}, steps AS (
  SELECT *, dtime - lag(dtime) OVER (PARTITION BY proid, mac ORDER BY dtime) AS pause FROM seen
), numbered AS (
  SELECT *, sum(CASE WHEN pause <= 300000 THEN 0 ELSE 1 END)
    OVER (PARTITION BY proid, mac ORDER BY dtime ROWS UNBOUNDED PRECEDING) AS visit
  FROM steps
)
SELECT proid, mac, min(dtime) AS start_time, max(dtime) AS end_time, count(*) AS sightings
FROM numbered GROUP BY proid, mac, visit
"""

NEW_AND_RETURNING_DEVICES = f"""WITH {_PLACED}, days AS (
  SELECT DISTINCT proid, mac,
    dtime - (((dtime + 28800000) % 86400000) + 86400000) % 86400000 AS start_time
  FROM seen
)
SELECT d.proid,
       count(*) FILTER (WHERE e.mac IS NULL) AS new_devices,
       count(*) FILTER (WHERE e.mac IS NOT NULL) AS returning_devices,
       d.start_time, d.start_time + 86400000 AS end_time
FROM days d LEFT JOIN (SELECT proid, mac, min(start_time) AS first FROM days GROUP BY ALL) e
  ON d.proid = e.proid AND d.mac = e.mac AND e.first < d.start_time
GROUP BY d.proid, d.start_time
"""

PROJECT_OVERLAP = f"""WITH {_PLACED}, known AS (
  SELECT DISTINCT proid, mac FROM seen
), sizes AS (
  SELECT proid, count(*) AS n FROM known GROUP BY proid
)
SELECT a.proid AS proid_a, b.proid AS proid_b, count(*) AS shared_devices,
       any_value(x.n) AS devices_a, any_value(y.n) AS devices_b
FROM known a JOIN known b ON a.mac = b.mac AND a.proid < b.proid
JOIN sizes x ON x.proid = a.proid JOIN sizes y ON y.proid = b.proid
GROUP BY a.proid, b.proid
"""

OWNER_SUGGESTIONS = f"""WITH {_PLACED}, presence AS (
  SELECT DISTINCT mmac, matched, proid, mac, dtime - ((dtime % 1000) + 1000) % 1000 AS sec FROM placed WHERE mac <> ''
), orphan AS (
  SELECT DISTINCT mmac FROM placed WHERE NOT matched AND mmac IS NOT NULL
), shares AS (
  SELECT p.mmac, q.proid, count(*) AS n
  FROM presence p JOIN (SELECT DISTINCT proid, mac, sec FROM presence WHERE matched AND proid IS NOT NULL) q
    ON p.mac = q.mac AND p.sec = q.sec
  WHERE NOT p.matched GROUP BY p.mmac, q.proid
), best AS (
  SELECT * FROM shares QUALIFY row_number() OVER (PARTITION BY mmac ORDER BY n DESC, proid) = 1
)
SELECT o.mmac, b.proid, coalesce(b.n, 0) AS shared,
       (SELECT count(*) FROM presence p WHERE p.mmac = o.mmac) AS presences
FROM orphan o LEFT JOIN best b ON b.mmac = o.mmac
"""

# Days at UTC+8 and the windows of one second, on epoch milliseconds.
_DAY = "({0} - ((({0} + 28800000) % 86400000) + 86400000) % 86400000)"

# One row per sighting of the log whose time a timestamp can hold, with its project.
_LIVE = f"""{TYPED}, live AS (
  SELECT DISTINCT seq, proid, mmac, mac, dtime FROM enriched WHERE dtime BETWEEN -62135596800000 AND 253402300799999
)"""

LIVE_VISITS = f"""WITH {_LIVE}, seen AS (
  SELECT * FROM live WHERE mac <> '' AND proid IS NOT NULL
), steps AS (
  SELECT *, dtime - lag(dtime) OVER (PARTITION BY proid, mac ORDER BY dtime) AS pause FROM seen
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause > 300000)
    OVER (PARTITION BY proid, mac ORDER BY dtime ROWS UNBOUNDED PRECEDING) AS visit
  FROM steps
)
SELECT proid, mac, min(dtime) AS start_time, max(dtime) AS end_time, count(*) AS sightings
FROM numbered GROUP BY proid, mac, visit
HAVING max(dtime) + 300000 < (SELECT max(dtime) FROM seen)
"""

_PROBE = "nullif(translate(trim(mmac, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"

SILENT_PROBE_ALERTS = f"""WITH {_LIVE}, seen AS (
  SELECT DISTINCT {_PROBE} AS mmac, dtime FROM live WHERE {_PROBE} IS NOT NULL
), following AS (
  SELECT *, lead(dtime) OVER (PARTITION BY mmac ORDER BY dtime) AS next FROM seen
)
SELECT mmac, dtime AS last_seen FROM following
WHERE (next IS NULL OR next > dtime + 1800000) AND (SELECT max(dtime) FROM seen) > dtime + 1800000
"""

PEAK_OCCUPANCY = f"""WITH visits AS ({DEVICE_VISITS}), parts AS (
  SELECT proid, unnest(range({_DAY.format("start_time")}, end_time + 1, 86400000)) AS day, start_time, end_time FROM visits
), cut AS (
  SELECT proid, day, greatest(start_time, day) AS a, least(end_time, day + 86399999) AS b FROM parts
), present AS (
  SELECT t.proid, t.day, t.a, count(*) AS n
  FROM (SELECT DISTINCT proid, day, a FROM cut) t JOIN cut c ON c.proid = t.proid AND c.day = t.day AND t.a BETWEEN c.a AND c.b
  GROUP BY ALL
)
SELECT proid, max(n) AS peak, arg_min(a, (-n, a)) AS peak_time, day AS start_time, day + 86400000 AS end_time
FROM present GROUP BY proid, day
"""

RECOUNT_CHANGED_WINDOWS = f"""WITH {TYPED}, cut AS (
  SELECT (min(epoch_us(captured_at)) + max(epoch_us(captured_at))) // 2 AS t FROM change_log
), counted AS (
  SELECT e.proid, coalesce('m' || e.mac, '-') AS device, dtime, {_START_1S} AS start_time,
         epoch_us(l.captured_at) <= (SELECT t FROM cut) AS early
  FROM enriched e JOIN (SELECT DISTINCT seq, captured_at FROM change_log) l USING (seq) WHERE e.proid IS NOT NULL
)
SELECT proid, count(DISTINCT device) FILTER (WHERE early) AS old_total, count(DISTINCT device) AS total,
       start_time, start_time + 1000 AS end_time
FROM counted WHERE start_time + 1000 <= (SELECT max(dtime) FROM counted WHERE early)
GROUP BY proid, start_time HAVING old_total <> total
"""

PROBE_HANDOVER = f"""WITH {_PLACED}, named AS (
  SELECT DISTINCT mac, dtime, {_PROBE} AS mmac FROM moments WHERE mac <> '' AND {_PROBE} IS NOT NULL
), steps AS (
  SELECT mac, dtime, lag(dtime) OVER (PARTITION BY mac ORDER BY dtime) AS earlier FROM (SELECT DISTINCT mac, dtime FROM named)
)
SELECT a.mmac AS from_mmac, b.mmac AS to_mmac, count(*) AS handovers, count(DISTINCT s.mac) AS devices
FROM steps s JOIN named a ON a.mac = s.mac AND a.dtime = s.earlier JOIN named b ON b.mac = s.mac AND b.dtime = s.dtime
WHERE s.dtime - s.earlier <= 60000 AND a.mmac <> b.mmac
GROUP BY a.mmac, b.mmac
"""

PROBE_VOLUME_SHIFTS = f"""WITH {_PLACED}, named AS (
  SELECT {_PROBE} AS mmac, dtime - ((dtime % 3600000) + 3600000) % 3600000 AS hour FROM moments WHERE {_PROBE} IS NOT NULL
), hours AS (
  SELECT hour, row_number() OVER (ORDER BY hour) AS k, count(*) OVER () AS n FROM (SELECT DISTINCT hour FROM named)
), grid AS (
  SELECT p.mmac, h.k, h.n, count(s.mmac) AS x
  FROM (SELECT DISTINCT mmac FROM named) p CROSS JOIN hours h LEFT JOIN named s ON s.mmac = p.mmac AND s.hour = h.hour
  GROUP BY ALL
), sums AS (
  SELECT *, sum(x) OVER (PARTITION BY mmac ORDER BY k) AS c, sum(x) OVER (PARTITION BY mmac) AS s,
         stddev_pop(x) OVER (PARTITION BY mmac) AS spread FROM grid
), best AS (
  SELECT *, row_number() OVER (PARTITION BY mmac ORDER BY abs(n * c - k * s) DESC, k) AS place FROM sums
)
SELECT b.mmac, h.hour AS shift_time, c / b.k AS mean_before, (s - c) / (b.n - b.k) AS mean_after
FROM best b JOIN hours h ON h.k = b.k + 1
WHERE place = 1 AND abs(b.n * c - b.k * s) > 1.36 * spread * b.n * sqrt(b.n)
"""
