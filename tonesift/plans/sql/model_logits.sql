-- uses: messages, topic.texts, text_scores
SELECT msg_partition, msg_offset, model_name, logit0, logit1 FROM messages JOIN text_scores ON text = comment
