"""Models trained on the readings. Each is stored as a table, so that new data can be scored."""

from datetime import datetime

# Default start of the holdout set: rows from this time on are scored but excluded from training.
HOLDOUT_START = datetime(2024, 2, 28)
