-- uses: scored_messages
SELECT msg_partition, msg_offset, comment, prediction FROM scored_messages
