"""Model training, persistence and inference. All training runs as Spark jobs."""
