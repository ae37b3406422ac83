"""Models trained on the change log, used to size, schedule and monitor loads."""
