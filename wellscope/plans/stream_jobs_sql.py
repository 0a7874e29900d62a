"""Reference SQL (DuckDB dialect) for the final state of the streaming and merge jobs."""

STREAM_SURVEY_INGEST_SQL = """
WITH d AS (SELECT * FROM survey_responses
           QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at) = 1)
SELECT response_id, user_id, event_time, received_at,
       epoch_us(received_at) - epoch_us(event_time) > 86400000000 AS late,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM d
"""

STREAM_DAILY_COUNTS_SQL = """
WITH d AS (SELECT * FROM survey_responses
           QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at) = 1)
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS submissions,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS late
FROM d GROUP BY 1
"""

UPSERT_SURVEY_SQL = """
SELECT user_id, event_time,
       arg_max(response_id, (received_at, response_id)) AS response_id,
       max(received_at) AS received_at,
       count(DISTINCT response_id) AS versions, count(*) AS deliveries
FROM survey_responses GROUP BY user_id, event_time
"""
