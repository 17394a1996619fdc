"""SQL (DuckDB dialect) stating what some jobs return.

Each constant is a query over the landed tables registered as views under
their table names; the tests run it with DuckDB and compare the result with
the Spark job's. Only jobs whose result plain SQL can state have one; the
workbook-based jobs need XLSX decoding and are tested against brute-force
Python instead.
"""

# The usable responses of the spot price dataset, each with its records array.
_USABLE_PRICE_RESPONSES = """
usable AS (
  SELECT response_id, query_start, fetched_at, json_extract(body, '$.result.records') AS recs
  FROM market_responses
  WHERE dataset_id = '96D56E' AND http_status = 200
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.result.records') = 'ARRAY'),
exploded AS (
  SELECT u.*, i AS rec_index, json_extract(recs, '$[' || i || ']') AS rec
  FROM usable u, unnest(range(json_array_length(recs)::BIGINT)) AS t(i)),
fields AS (
  SELECT *,
    CASE WHEN json_exists(rec, '$.Fecha') THEN json_extract_string(rec, '$.Fecha')
         ELSE json_extract_string(rec, '$.fecha') END AS ts_text,
    json_extract_string(rec, '$.CodigoVariable') AS variable,
    json_extract_string(rec, '$.Version') AS version,
    TRY_CAST(json_extract_string(rec, '$.Valor') AS DOUBLE) AS price
  FROM exploded)"""

PRICE_RECORDS_SQL = f"""
WITH {_USABLE_PRICE_RESPONSES},
counted AS (
  SELECT response_id FROM usable
  QUALIFY row_number() OVER (PARTITION BY query_start ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT query_start AS query_day, response_id, CAST(rec_index AS INTEGER) AS rec_index,
       TRY_CAST(ts_text AS TIMESTAMP) AS ts, variable, version, price
FROM fields WHERE response_id IN (SELECT response_id FROM counted)
"""

UNWRAPPED_PRICE_RECORDS_SQL = f"""
WITH {_USABLE_PRICE_RESPONSES}
SELECT response_id, CAST(rec_index AS INTEGER) AS rec_index, ts_text, variable, version, price FROM fields
"""

FEED_STATUS_SQL = """
SELECT response_id, query_start AS query_day, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'http_error'
       WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'malformed'
       WHEN coalesce(json_type(body, '$.result.records'), 'NULL') <> 'ARRAY' THEN 'missing_records'
       WHEN json_array_length(json_extract(body, '$.result.records')) = 0 THEN 'empty'
       ELSE 'ok' END AS status,
  CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
            AND json_type(body, '$.result.records') = 'ARRAY'
       THEN CAST(json_array_length(json_extract(body, '$.result.records')) AS INTEGER) END AS records
FROM market_responses WHERE dataset_id = '96D56E'
"""

SCANNED_PRICE_FEED_SQL = """
SELECT response_id, query_start, fetched_at, http_status, body FROM market_responses
WHERE dataset_id = '96D56E' AND query_start BETWEEN DATE '2024-07-09' AND DATE '2024-07-20'
"""

FINAL_PRICE_LOOKUP_SQL = f"""
SELECT query_day, ts, price FROM ({PRICE_RECORDS_SQL}) WHERE variable = 'PPBOGReal' AND version = 'TXR'
"""

DUPLICATE_PRICE_TIMES_SQL = f"""
SELECT ts, count(*) AS records, count(DISTINCT price) AS distinct_prices, min(price) AS min_price,
       max(price) AS max_price
FROM ({FINAL_PRICE_LOOKUP_SQL}) WHERE ts IS NOT NULL GROUP BY ts HAVING count(*) >= 2
"""

MONTHLY_PRICE_STATS_SQL = f"""
SELECT variable, version, CAST(date_trunc('month', query_day) AS DATE) AS month, count(*) AS records,
       count(price) AS priced, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       count(DISTINCT query_day) AS days
FROM ({PRICE_RECORDS_SQL}) GROUP BY ALL
"""

PRICE_VERSION_SPREAD_SQL = f"""
WITH d AS (
  SELECT query_day,
    avg(price) FILTER (WHERE version = 'TXR') AS price_txr,
    avg(price) FILTER (WHERE version = 'TX1') AS price_tx1,
    avg(price) FILTER (WHERE version = 'TX2') AS price_tx2
  FROM ({PRICE_RECORDS_SQL}) WHERE variable = 'PPBOGReal' GROUP BY query_day)
SELECT query_day, price_txr, price_tx1, price_tx2, price_txr - price_tx1 AS spread_tx1,
       price_txr - price_tx2 AS spread_tx2
FROM d WHERE price_txr IS NOT NULL AND (price_tx1 IS NOT NULL OR price_tx2 IS NOT NULL)
"""

FEED_FRESHNESS_SQL = """
SELECT dataset_id, max(query_end) AS latest_day, count(*) AS responses, count(DISTINCT query_start) AS days,
  median(epoch_us(fetched_at - CAST(query_end + 1 AS TIMESTAMP)) / 3.6e9) AS median_lag_hours,
  max(epoch_us(fetched_at - CAST(query_end + 1 AS TIMESTAMP)) / 3.6e9) AS max_lag_hours
FROM market_responses WHERE http_status = 200 GROUP BY dataset_id
"""

PRICE_REFETCH_DAYS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-09', DATE '2024-07-21', INTERVAL 1 DAY) t(d)),
r AS (SELECT * FROM market_responses WHERE dataset_id = '96D56E'),
good AS (
  SELECT DISTINCT query_start FROM r
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.result.records') = 'ARRAY'
    AND json_array_length(json_extract(body, '$.result.records')) > 0),
latest AS (
  SELECT query_start, http_status FROM r
  QUALIFY row_number() OVER (PARTITION BY query_start ORDER BY fetched_at DESC, response_id DESC) = 1),
att AS (SELECT query_start, count(*) AS attempts FROM r GROUP BY query_start)
SELECT d.day, coalesce(att.attempts, 0) AS attempts, latest.http_status AS last_status
FROM days d LEFT JOIN att ON att.query_start = d.day LEFT JOIN latest ON latest.query_start = d.day
WHERE d.day NOT IN (SELECT query_start FROM good)
"""

# Parsed dispatch messages: hour read as strict ISO-8601 local time.
_PARSED_MESSAGES = r"""
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(FechaHora, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                 THEN TRY_CAST(replace(FechaHora, 'T', ' ') AS TIMESTAMP) END AS hour
  FROM dispatch_records)"""

COMMITMENTS_SQL = f"""
WITH {_PARSED_MESSAGES}
SELECT CodigoPlanta AS plant, CodigoUnidad AS unit, hour, CAST(hour AS DATE) AS day, Valor AS kwh,
       received_at, msg_offset
FROM parsed WHERE CodigoPlanta IS NOT NULL AND hour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CodigoPlanta, CodigoUnidad, hour
                           ORDER BY received_at DESC, msg_offset DESC) = 1
"""

DAILY_COMMITMENT_TOTALS_SQL = f"""
SELECT plant, day, coalesce(sum(kwh), 0.0) AS commitment_kwh, count(*) AS messages
FROM ({COMMITMENTS_SQL}) GROUP BY plant, day
"""

REDELIVERED_MESSAGES_SQL = f"""
WITH {_PARSED_MESSAGES},
msgs AS (
  SELECT CodigoPlanta AS plant, CAST(hour AS DATE) AS day, msg_offset, FechaHora, CodigoUnidad, Valor,
         count(*) AS n FROM parsed GROUP BY ALL),
payloads AS (
  SELECT plant, day, FechaHora, CodigoUnidad, Valor, sum(n) AS n, count(*) AS m FROM msgs GROUP BY ALL),
g AS (SELECT plant, day, sum(n) AS n, sum(m) AS m, count(*) AS p FROM payloads GROUP BY ALL)
SELECT plant, day, CAST(n - m AS BIGINT) AS replayed_rows, CAST(m - p AS BIGINT) AS redelivered
FROM g WHERE n > m OR m > p
"""

LATE_ARRIVALS_SQL = f"""
WITH {_PARSED_MESSAGES},
msgs AS (SELECT DISTINCT ON (msg_offset) * FROM parsed WHERE hour IS NOT NULL)
SELECT CAST(hour AS DATE) AS day, count(*) AS messages,
  count(*) FILTER (WHERE received_at >= CAST(CAST(hour AS DATE) AS TIMESTAMP)) AS late,
  count(*) FILTER (WHERE received_at >= CAST(CAST(hour AS DATE) + 1 AS TIMESTAMP)) AS very_late,
  max(epoch_us(received_at - hour) / 3.6e9) AS max_delay_hours
FROM msgs GROUP BY 1
"""

ARRIVAL_WINDOWS_SQL = """
WITH msgs AS (SELECT DISTINCT ON (msg_offset) * FROM dispatch_records)
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS messages,
       count(DISTINCT CodigoPlanta) AS plants, coalesce(sum(Valor), 0.0) AS kwh
FROM msgs GROUP BY 1
"""

ACCEPTED_COMMITMENT_TOTALS_SQL = f"""
WITH {_PARSED_MESSAGES},
accepted AS (
  SELECT * FROM parsed WHERE CodigoPlanta IS NOT NULL AND hour IS NOT NULL
    AND received_at < CAST(CAST(hour AS DATE) + 3 AS TIMESTAMP)),
counted AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY CodigoPlanta, CodigoUnidad, hour
                             ORDER BY received_at DESC, msg_offset DESC) = 1)
SELECT CodigoPlanta AS plant, CAST(hour AS DATE) AS day, coalesce(sum(Valor), 0.0) AS commitment_kwh,
       count(*) AS messages
FROM counted GROUP BY 1, 2
"""

_RANGE_DAYS = """days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-09', DATE '2024-07-21', INTERVAL 1 DAY) t(d))"""

_DAILY_FINAL_PRICE = f"""daily AS (
  SELECT CAST(ts AS DATE) AS day, avg(price) AS price FROM ({FINAL_PRICE_LOOKUP_SQL})
  WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP) GROUP BY 1 HAVING avg(price) IS NOT NULL)"""

PRICE_GAP_DAYS_SQL = f"""
WITH {_USABLE_PRICE_RESPONSES},
{_RANGE_DAYS},
counted AS (SELECT DISTINCT query_start AS day FROM usable),
final AS (SELECT ts FROM ({FINAL_PRICE_LOOKUP_SQL}) WHERE ts IS NOT NULL)
SELECT d.day,
  CASE WHEN d.day NOT IN (SELECT day FROM counted) THEN 'no_response'
       WHEN EXISTS (SELECT 1 FROM final f WHERE CAST(f.ts AS DATE) = d.day) THEN 'off_midnight'
       ELSE 'missing' END AS reason
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM final f WHERE f.ts = CAST(d.day AS TIMESTAMP))
"""

PRICE_GAP_FILL_SQL = f"""
WITH {_DAILY_FINAL_PRICE}, {_RANGE_DAYS},
src AS (
  SELECT d.day, (SELECT max(x.day) FROM daily x WHERE x.day <= d.day) AS source_day FROM days d)
SELECT s.day, daily.price, s.source_day, coalesce(s.source_day IS NOT NULL AND s.source_day <> s.day, false) AS filled
FROM src s LEFT JOIN daily ON daily.day = s.source_day
"""

PRICE_SPIKE_DAYS_SQL = f"""
WITH {_DAILY_FINAL_PRICE},
base AS (
  SELECT d.day, d.price,
    (SELECT median(x.price) FROM daily x WHERE x.day BETWEEN d.day - 30 AND d.day - 1) AS baseline,
    (SELECT count(*) FROM daily x WHERE x.day BETWEEN d.day - 30 AND d.day - 1) AS n
  FROM daily d)
SELECT day, price, baseline, price / baseline AS ratio FROM base WHERE n >= 10 AND price > 1.5 * baseline
"""

PORTFOLIO_OVERLAP_SQL = """
SELECT plant_code, count(*) AS portfolios, list_sort(list(portfolio_id)) AS ids
FROM (SELECT DISTINCT plant_code, portfolio_id FROM portfolio_members
      WHERE plant_code IS NOT NULL AND portfolio_id IS NOT NULL)
GROUP BY plant_code HAVING count(*) >= 2
"""

def position_report_sql(portfolio: str = "PF001", start_day: str = "2024-07-09", end_day: str = "2024-07-20") -> str:
    """The report over a view ``readings`` of decoded capacity readings and the landed feeds."""
    return f"""
WITH prices AS ({PRICE_RECORDS_SQL}),
commitments AS ({COMMITMENTS_SQL}),
plants AS (SELECT DISTINCT plant_code AS plant FROM portfolio_members
           WHERE portfolio_id = '{portfolio}' AND plant_code IS NOT NULL),
cap AS (
  SELECT plant, CAST(ts AS DATE) AS day, coalesce(sum(kwh), 0.0) AS capacity_kwh FROM readings
  WHERE plant IN (SELECT plant FROM plants) AND ts IS NOT NULL GROUP BY 1, 2),
com AS (
  SELECT plant, day, coalesce(sum(kwh), 0.0) AS commitment_kwh FROM commitments
  WHERE plant IN (SELECT plant FROM plants) AND day BETWEEN DATE '{start_day}' AND DATE '{end_day}'
  GROUP BY 1, 2),
p AS (SELECT ts, price FROM prices WHERE variable = 'PPBOGReal' AND version = 'TXR'
      AND query_day BETWEEN DATE '{start_day}' AND DATE '{end_day}'),
valued AS (
  SELECT plant, day, capacity_kwh, commitment_kwh, capacity_kwh - commitment_kwh AS net_kwh, price,
         (capacity_kwh - commitment_kwh) * price / 1000000 AS amount
  FROM cap LEFT JOIN com USING (plant, day) LEFT JOIN p ON CAST(day AS TIMESTAMP) = p.ts)
SELECT plant, day, capacity_kwh, commitment_kwh, net_kwh,
       round_even(price * 100, 0) / 100 + 0.0 AS price,
       round_even(amount * 100, 0) / 100 + 0.0 AS amount_mcop,
       CASE WHEN amount < 0 THEN 'Compra' ELSE 'Vender' END AS operation
FROM valued
"""


ALL = {
    "streaming_price_ingest": PRICE_RECORDS_SQL,
    "unwrap_price_records": UNWRAPPED_PRICE_RECORDS_SQL,
    "feed_status": FEED_STATUS_SQL,
    "scan_price_feed": SCANNED_PRICE_FEED_SQL,
    "daily_spot_price": FINAL_PRICE_LOOKUP_SQL,
    "duplicate_price_days": DUPLICATE_PRICE_TIMES_SQL,
    "monthly_price_stats": MONTHLY_PRICE_STATS_SQL,
    "price_version_spread": PRICE_VERSION_SPREAD_SQL,
    "feed_freshness": FEED_FRESHNESS_SQL,
    "price_refetch_days": PRICE_REFETCH_DAYS_SQL,
    "streaming_commitment_dedup": COMMITMENTS_SQL,
    "daily_commitment_totals": DAILY_COMMITMENT_TOTALS_SQL,
    "streaming_late_arrivals": LATE_ARRIVALS_SQL,
    "streaming_arrival_windows": ARRIVAL_WINDOWS_SQL,
    "streaming_commitment_totals": ACCEPTED_COMMITMENT_TOTALS_SQL,
    "portfolio_overlap": PORTFOLIO_OVERLAP_SQL,
    "price_gap_days": PRICE_GAP_DAYS_SQL,
    "price_gap_fill": PRICE_GAP_FILL_SQL,
    "price_spike_days": PRICE_SPIKE_DAYS_SQL,
}
