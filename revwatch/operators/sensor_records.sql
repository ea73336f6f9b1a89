SELECT * FROM decoded_messages WHERE topic = 'sensor_messages'
