"""Statistical models with distributed training and inference."""
