SELECT * FROM decoded_messages WHERE topic = 'enriched_messages'
