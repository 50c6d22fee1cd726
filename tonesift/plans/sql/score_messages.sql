-- uses: classified_messages
SELECT msg_partition, msg_offset, msg_day, thread, prediction, p0, p1 FROM classified_messages
