"""Analytics on training run telemetry: task metrics, resource samples, logs and worker reports."""
