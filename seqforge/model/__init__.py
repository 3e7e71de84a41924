"""The next-token regressor: distributed training, scoring and decoding."""
