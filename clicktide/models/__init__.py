"""Models trained on the event logs, each with persistence and evaluation metrics."""
