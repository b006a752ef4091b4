"""Plain-SQL statements of what several jobs return, for checking them with DuckDB.

Each constant is a self-contained DuckDB query over the tables registered as
views under their own names (topic_records, recovered_records,
schema_registry, consumer_commits, events). They restate the result
directly from the tables, without the jobs' distributed plans, and the tests
compare each job with its statement. Jobs whose result needs Avro decoding
have no statement here; they are checked against the codec's own tests.
"""

# Frame parts of a value: hex digits 1-2 are the magic byte, 3-10 the schema id.
_FRAMED = """
  SELECT *,
    octet_length(value) >= 5 AS framed,
    CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS uid
  FROM topic_records
"""

_SID = "CASE WHEN framed THEN (CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END)::INTEGER END"

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM topic_records"

FRAME_SPLIT_SQL = f"""
WITH f AS ({_FRAMED})
SELECT topic, "partition", "offset",
  CASE WHEN framed THEN ('0x' || substr(hex(value), 1, 2))::INTEGER END AS value_magic_byte,
  {_SID} AS value_schema_id,
  CASE WHEN framed THEN unhex(substr(hex(value), 11)) END AS value_serialized_data
FROM f
"""

DISTINCT_SCHEMA_IDS_SQL = f"""
WITH f AS ({_FRAMED})
SELECT DISTINCT {_SID} AS value_schema_id FROM f WHERE framed
"""

SCHEMA_LOOKUP_SQL = f"""
WITH f AS ({_FRAMED}),
     ids AS (SELECT schema_id, min(schema) AS schema FROM schema_registry GROUP BY schema_id)
SELECT f.topic, f."partition", f."offset", {_SID} AS value_schema_id, ids.schema AS value_schema
FROM f LEFT JOIN ids ON ids.schema_id = ({_SID})
"""

SCHEMA_FILTER_SQL = f"""
WITH f AS ({_FRAMED})
SELECT topic, "partition", "offset", {_SID} AS value_schema_id, unhex(substr(hex(value), 11)) AS value_serialized_data
FROM f WHERE framed AND ({_SID}) = 3
"""

TOPIC_FILTER_SQL = "SELECT * FROM topic_records WHERE topic = 'user-actions'"

EXPR_FILTER_SQL = "SELECT event_id AS trip_id, value AS fare_amount FROM events WHERE value < 30"

PREVIEW_SQL = 'SELECT * FROM topic_records ORDER BY topic, "partition", "offset" LIMIT 10'

PARTITION_STATS_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", count(*) AS copies,
         max(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes,
         max("timestamp") AS ts
  FROM topic_records GROUP BY ALL)
SELECT topic, "partition", sum(copies)::BIGINT AS "rows", count(*)::BIGINT AS records,
       min("offset") AS min_offset, max("offset") AS max_offset, sum(bytes)::BIGINT AS bytes,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM r GROUP BY ALL
"""

HOT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records),
     t AS (SELECT topic, count(*) AS n FROM r GROUP BY topic),
     k AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY ALL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM k)
SELECT ranked.topic, rank::INTEGER AS rank, key, records::BIGINT AS records, records / t.n AS share
FROM ranked JOIN t USING (topic) WHERE rank <= 10
"""

DAILY_TOPIC_BYTES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_records)
SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS records,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       count(DISTINCT key)::BIGINT AS keys
FROM r GROUP BY ALL
"""

MISSING_SCHEMAS_SQL = f"""
WITH f AS ({_FRAMED}), g AS (SELECT topic, "partition", "offset", {_SID} AS sid FROM f WHERE framed)
SELECT topic, sid AS value_schema_id, count(DISTINCT ("partition", "offset"))::BIGINT AS records, count(*)::BIGINT AS "rows"
FROM g WHERE sid NOT IN (SELECT schema_id FROM schema_registry) GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
     l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

ARCHIVE_DEDUP_SQL = "SELECT DISTINCT * FROM topic_records"

LATEST_PER_KEY_SQL = """
WITH r AS (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM topic_records),
     m AS (SELECT topic, "partition", key, max("offset") AS mo FROM r WHERE key IS NOT NULL GROUP BY ALL)
SELECT r.* FROM r JOIN m ON r.topic = m.topic AND r."partition" = m."partition" AND r.key = m.key AND r."offset" = m.mo
WHERE r.value IS NOT NULL
UNION ALL
SELECT * FROM r WHERE key IS NULL
"""

RETENTION_FILTER_SQL = """
WITH r AS (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM topic_records),
     s AS (SELECT *, sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))
                     OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS newer FROM r)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM s
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-15 00:00:00+00' - INTERVAL 7 DAY AND newer <= 104857600
"""

CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
         max(committed_at) AS committed_at
  FROM consumer_commits GROUP BY ALL),
  d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
  e AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM d GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.committed_at, e.log_end_offset,
       e.log_end_offset - c.committed_offset AS lag,
       (SELECT count(*) FROM d WHERE d.topic = c.topic AND d."partition" = c."partition"
                               AND d."offset" >= c.committed_offset)::BIGINT AS records_behind
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""

TOPIC_REPLAY_SQL = """
SELECT DISTINCT 'user-actions-recovered' AS topic, "partition", "offset" AS source_offset, key, value, headers
FROM topic_records WHERE topic = 'user-actions'
"""

_MATCH = """
  src AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_records WHERE topic = 'user-actions'),
  s AS (SELECT "partition", key, value, count(*) AS s FROM src GROUP BY ALL),
  t AS (SELECT "partition", key, value, count(*) AS t FROM recovered_records GROUP BY ALL),
  m AS (SELECT coalesce(s."partition", t."partition") AS "partition",
               CASE WHEN s.s IS NOT NULL THEN s.key ELSE t.key END AS key,
               CASE WHEN s.s IS NOT NULL THEN s.value ELSE t.value END AS value,
               coalesce(s.s, 0) AS s, coalesce(t.t, 0) AS t
        FROM s FULL OUTER JOIN t ON s."partition" = t."partition"
             AND s.key IS NOT DISTINCT FROM t.key AND s.value IS NOT DISTINCT FROM t.value)
"""

DELIVERY_REPORT_SQL = f"""
WITH {_MATCH},
  rng AS (SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset FROM recovered_records GROUP BY ALL),
  per AS (SELECT "partition", sum(s) AS sent, sum(least(s, t)) AS delivered, sum(t - least(s, t)) AS extra FROM m GROUP BY ALL)
SELECT per."partition", sent::BIGINT AS sent, delivered::BIGINT AS delivered, (sent - delivered)::BIGINT AS missing,
       extra::BIGINT AS extra, first_offset, last_offset
FROM per LEFT JOIN rng USING ("partition")
"""

REPLAY_RESUME_SQL = f"""
WITH {_MATCH},
  ranked AS (SELECT src.*, row_number() OVER (PARTITION BY src."partition", src.key, src.value ORDER BY src."offset" DESC) AS r
             FROM src)
SELECT ranked."partition", ranked."offset" AS source_offset, ranked.key, ranked.value
FROM ranked JOIN m ON ranked."partition" = m."partition"
     AND ranked.key IS NOT DISTINCT FROM m.key AND ranked.value IS NOT DISTINCT FROM m.value
WHERE r <= s - t
"""

LATEST_SCHEMA_SQL = """
WITH names(record_name) AS (VALUES ('UserCreated'), ('UserLoginAttempt'), ('OrderPlaced'),
                                   ('PaymentProcessed'), ('ShipmentStatus'), ('InventoryUpdate')),
     l AS (SELECT subject, max(version) AS v FROM schema_registry GROUP BY subject)
SELECT n.record_name, 'user-actions-' || n.record_name AS subject, r.version AS latest_version,
       r.schema_id AS latest_schema_id, r.schema AS latest_schema
FROM names n JOIN l ON l.subject = 'user-actions-' || n.record_name
JOIN schema_registry r ON r.subject = l.subject AND r.version = l.v
"""

HEADER_CENSUS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", headers FROM topic_records),
     e AS (SELECT topic, "partition", "offset", h.key AS header_key, h.value AS hv
           FROM r, unnest(headers) AS u(h)),
     per AS (SELECT topic, "partition", "offset", header_key, count(*) AS occ,
                    count(*) FILTER (WHERE hv IS NULL) AS nulls, max(octet_length(hv)) AS maxlen
             FROM e GROUP BY ALL)
SELECT topic, header_key, count(*)::BIGINT AS records, sum(occ)::BIGINT AS occurrences,
       count(*) FILTER (WHERE occ > 1)::BIGINT AS repeated, sum(nulls)::BIGINT AS null_values,
       max(maxlen)::INTEGER AS max_value_bytes
FROM per GROUP BY ALL
"""

COMPACTED_REPLAY_SQL = """
WITH r AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp", headers
           FROM topic_records WHERE topic = 'user-actions'),
     s AS (SELECT *, sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))
                     OVER (PARTITION BY "partition" ORDER BY "offset" DESC) AS newer FROM r),
     k AS (SELECT * FROM s WHERE "timestamp" >= TIMESTAMPTZ '2025-03-15 00:00:00+00' - INTERVAL 7 DAY
                           AND newer <= 104857600),
     m AS (SELECT "partition", key, max("offset") AS mo FROM k WHERE key IS NOT NULL GROUP BY ALL)
SELECT k."partition", k."offset" AS source_offset, k.key, k.value, k.headers
FROM k JOIN m ON k."partition" = m."partition" AND k.key = m.key AND k."offset" = m.mo
WHERE k.value IS NOT NULL
UNION ALL
SELECT "partition", "offset" AS source_offset, key, value, headers FROM k WHERE key IS NULL
"""

START_POSITION_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp" FROM topic_records'

# Start at the committed positions of group archive-ingest.
START_POSITION_COMMITTED_SQL = """
WITH c AS (SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS pos
           FROM consumer_commits WHERE group_id = 'archive-ingest' GROUP BY ALL)
SELECT t.key, t.value, t.topic, t."partition", t."offset", t."timestamp"
FROM topic_records t LEFT JOIN c ON t.topic = c.topic AND t."partition" = c."partition"
WHERE c.pos IS NULL OR t."offset" >= c.pos
"""

_SILVER = """
  f AS (SELECT file_path, min(arrived_at) AS a FROM landing_json GROUP BY file_path),
  l AS (SELECT j.* FROM landing_json j JOIN f ON j.file_path = f.file_path AND j.arrived_at = f.a),
  b AS (SELECT file_path, line_number, line FROM l
        WHERE NOT regexp_matches(line, '^\\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'),
  s AS (SELECT file_path, line_number,
          CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.id') AS BIGINT) END AS id,
          CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
          CASE WHEN json_type(line, '$.date') = 'VARCHAR'
                    AND regexp_matches(json_extract_string(line, '$.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
               THEN CAST(try_strptime(json_extract_string(line, '$.date'), '%Y-%m-%d') AS DATE) END AS formatted_date
        FROM b)
"""

PARSE_DATE_SQL = f"WITH {_SILVER} SELECT file_path, line_number, id, name, formatted_date FROM s"

DAILY_COUNT_SQL = f"WITH {_SILVER} SELECT formatted_date, count(id)::BIGINT AS daily_count FROM s GROUP BY formatted_date"

STATEMENTS = {
    "row_count": ROW_COUNT_SQL,
    "frame_split": FRAME_SPLIT_SQL,
    "distinct_schema_ids": DISTINCT_SCHEMA_IDS_SQL,
    "schema_lookup": SCHEMA_LOOKUP_SQL,
    "schema_filter": SCHEMA_FILTER_SQL,
    "topic_filter": TOPIC_FILTER_SQL,
    "expr_filter": EXPR_FILTER_SQL,
    "preview": PREVIEW_SQL,
    "partition_stats": PARTITION_STATS_SQL,
    "hot_keys": HOT_KEYS_SQL,
    "daily_topic_bytes": DAILY_TOPIC_BYTES_SQL,
    "missing_schemas": MISSING_SCHEMAS_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "archive_dedup": ARCHIVE_DEDUP_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "retention_filter": RETENTION_FILTER_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "latest_schema": LATEST_SCHEMA_SQL,
    "header_census": HEADER_CENSUS_SQL,
    "start_position": START_POSITION_SQL,
}
