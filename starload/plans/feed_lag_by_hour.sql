-- uses: feed_message_rows
-- Per topic and hour of delivery: messages, rejects, largest delivery lag and late messages.
WITH t AS (
    SELECT *, CASE WHEN reject_reason IS NULL AND updated_at IS NOT NULL
                   THEN (epoch_us(msg_timestamp) - epoch_us(updated_at)) / 1e6 END AS lag
    FROM feed_message_rows
)
SELECT msg_topic, date_trunc('hour', msg_timestamp) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS late_messages
FROM t GROUP BY 1, 2
