"""Publishing, synthetic data generation and change tracking for the car register."""
