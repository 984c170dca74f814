"""Log-rate regression models, hyperparameter tuning, and the persisted model used to price loads."""
