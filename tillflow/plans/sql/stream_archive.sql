SELECT * EXCLUDE (topic_partition, topic_offset, received_at) FROM decoded
