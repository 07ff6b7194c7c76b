-- uses: feed_message_rows
-- Each distinct message of the change feed, parsed by its topic's table, with a reject reason.
SELECT msg_topic, msg_partition, msg_offset, entity_id, batch_id, updated_at, reject_reason FROM feed_message_rows
