"""Models that impute missing delivery data, with distributed training and inference."""
