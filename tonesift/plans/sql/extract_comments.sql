-- uses: messages
SELECT msg_partition, msg_offset, value, kind, comment FROM messages
