"""Models trained on the warehouse tables. Each is fitted on Spark, saved, and reloaded for inference."""
