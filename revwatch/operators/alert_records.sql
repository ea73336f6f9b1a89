SELECT * FROM decoded_messages WHERE topic = 'alert_messages'
