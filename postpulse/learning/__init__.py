"""Models trained on stored posts. Training uses only Spark counts and averages, so results are deterministic."""
