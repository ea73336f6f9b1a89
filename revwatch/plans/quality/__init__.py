"""Data quality audits for payloads, sensors, the car register and message delivery."""
