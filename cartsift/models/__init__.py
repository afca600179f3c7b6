"""Models trained on user and order data. Training and scoring both run on Spark."""
