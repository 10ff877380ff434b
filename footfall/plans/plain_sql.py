"""DuckDB common table expressions (CTEs) and SQL helpers shared across plans."""

from __future__ import annotations


def to_utc(column: str) -> str:
    """Build SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


ACCESS_CTES = f"""access AS (
    SELECT * REPLACE ({to_utc("arrived_at")} AS arrived_at, {to_utc("event_time")} AS event_time)
    FROM access_events),
answered AS (FROM access WHERE endpoint IS NOT NULL AND status_code IS NOT NULL),
timed AS (FROM access WHERE endpoint IS NOT NULL AND event_time IS NOT NULL),
attributed AS (FROM timed WHERE client_ip IS NOT NULL)"""


def floor_to(value: str, step: int) -> str:
    """Build SQL that floors a possibly negative value to a multiple of ``step``."""
    return f"({value} - ({value} % {step} + {step}) % {step})"


def epoch_millis(column: str) -> str:
    """Build SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"({floor_to(f'epoch_us({column})', 1000)} // 1000)"


def json_objects_cte(topic: str) -> str:
    """Build the ``objects`` CTE, adding ``body`` (if valid UTF-8) and ``doc`` (if an object)."""
    return f"""objects AS (
    SELECT * REPLACE ({to_utc("arrived_at")} AS arrived_at), try(decode(payload)) AS body,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{{') THEN body END AS doc
    FROM {topic})"""


def json_integer(key: str, sql_type: str) -> str:
    """Build SQL that extracts a JSON field if it is an unquoted integer that fits ``sql_type``."""
    is_integer = f"json_type(doc, '{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '{key}' AS {sql_type}) END"


def json_number(key: str) -> str:
    """Build SQL that truncates a quoted or unquoted JSON number to INT if in 32-bit range."""
    number = f"try_cast(doc ->> '{key}' AS DOUBLE)"
    return f"CASE WHEN {number} BETWEEN -2147483648 AND 2147483647 THEN trunc({number})::INT END"


def json_time(key: str) -> str:
    """Build SQL that parses a JSON field as a UTC timestamp if it is an ISO date-time."""
    text = f"(doc ->> '{key}')"
    naive_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    zoned_text = f"""CASE WHEN regexp_full_match({text}, '{naive_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{naive_pattern}(Z|[+-]\\d\\d:\\d\\d)') THEN {text} END"""
    return to_utc(f"try_cast({zoned_text} AS TIMESTAMPTZ)")


def access_records_cte(topic: str = "event_topic") -> str:
    """Build the ``records`` CTE with parsed fields and each decoder's validation result."""
    return f"""{json_objects_cte(topic)},
fields AS (
    SELECT *, doc ->> 'timestamp' AS time_text, {json_time("timestamp")} AS event_time,
           doc ->> 'metodo' AS http_method, doc ->> 'endpoint' AS endpoint,
           doc ->> 'ip_origem' AS client_ip,
           {json_integer("status", "INT")} AS status_code,
           {json_integer("tempo_resposta_ms", "INT")} AS latency_ms,
           {json_number("status")} AS any_status,
           {json_number("tempo_resposta_ms")} AS any_latency,
           (doc ->> 'status') IS NOT NULL AND any_status IS NULL
               OR (doc ->> 'tempo_resposta_ms') IS NOT NULL AND any_latency IS NULL AS bad_number
    FROM objects),
records AS (
    SELECT *, event_time IS NULL OR bad_number AS fatal, CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN NOT list_has_all(['timestamp', 'metodo', 'endpoint', 'status', 'tempo_resposta_ms',
                               'ip_origem'], json_keys(doc)) THEN 'unknown_key'
        WHEN bad_number OR list_has_any(json_type(doc, '$.*'), ['OBJECT', 'ARRAY']) THEN 'bad_value'
        WHEN endpoint IS NULL THEN 'no_endpoint'
        WHEN event_time IS NULL OR time_text NOT LIKE '%Z' THEN 'bad_time' END AS reason
    FROM fields)"""


RESULTS_CTES = f"""{json_objects_cte("result_topic")},
results AS (
    SELECT topic_partition, topic_offset, arrived_at, {json_time("window_start")} AS window_start,
           {json_time("window_end")} AS window_end, doc ->> 'endpoint' AS endpoint,
           {json_integer("count", "BIGINT")} AS cnt
    FROM objects WHERE doc IS NOT NULL)"""


def round_two_decimals(value: str) -> str:
    """Build SQL to round a double's shortest decimal form to two places, ties away from zero."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 22), 2)::DOUBLE"


def insights(events: str) -> str:
    """Build the ``insights`` CTE, which aggregates an events relation into endpoint metrics."""
    return f"""insights AS (
    SELECT endpoint, category, count(*) AS requests,
           {round_two_decimals("sum(latency_ms)::DOUBLE / count(latency_ms)")} AS avg_latency_ms,
           count(*) FILTER (status_code >= 500) AS errors_5xx,
           count(*) FILTER (status_code >= 400) AS errors_4xx_5xx, max(event_time) AS last_seen,
           {round_two_decimals("errors_4xx_5xx / requests * 100")} AS error_rate_pct
    FROM {events} LEFT JOIN endpoint_categories USING (endpoint)
    WHERE endpoint IS NOT NULL AND status_code IS NOT NULL
    GROUP BY endpoint, category)"""


def stamped(
    events: str, time_expr: str, order_by: str = "arrived_at, record_id"
) -> str:
    """Build the ``stamped`` CTE, adding event time ``t`` and its max over prior rows, ``clock``."""
    return f"""stamped AS (
    SELECT *, {time_expr} AS t,
           max({time_expr}) OVER (ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS clock
    FROM {events})"""


def windowed(events: str, time_expr: str) -> str:
    """Build the ``windowed`` CTE, which explodes each event into its ten sliding windows."""
    return f"""windowed AS (
    SELECT *, make_timestamp((end_ms - 600000) * 1000) AS window_start,
           make_timestamp(end_ms * 1000) AS window_end
    FROM (SELECT *, {floor_to(time_expr, 60000)} + unnest(range(1, 11)) * 60000 AS end_ms
          FROM {events}))"""


def counted(
    events: str, time_expr: str, order_by: str = "arrived_at, record_id"
) -> str:
    """Build the ``counted`` CTE of on-time events in windows closed by the final watermark."""
    return f"""{stamped(events, time_expr, order_by)}, {windowed("stamped", "t")},
counted AS (
    FROM windowed
    WHERE (clock IS NULL OR end_ms > clock - 30000)
        AND end_ms <= (SELECT max(t) FROM stamped) - 30000)"""


def successions(events: str) -> str:
    """Build CTEs for in-session transitions (``successions``) and endpoint changes (``moves``)."""
    return f"""successions AS (
    SELECT client_ip, lag(endpoint) OVER visit AS src, endpoint AS dst
    FROM {events}
    WINDOW visit AS (PARTITION BY client_ip ORDER BY event_time, record_id)
    QUALIFY event_time <= lag(event_time) OVER visit + INTERVAL 30 MINUTE),
moves AS (FROM successions WHERE src <> dst)"""


def sessions(events: str) -> str:
    """Build the ``visits`` CTE, adding a per-client session number to each event as ``visit``."""
    return f"""visits AS (
    SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY event_time) AS visit
    FROM (SELECT *, lag(event_time) OVER (PARTITION BY client_ip ORDER BY event_time) AS earlier,
                 coalesce(event_time > earlier + INTERVAL 30 MINUTE, true)::INT AS opens
          FROM {events}))"""
