"""Machine learning jobs on booking data. Training and scoring run on Spark over all rows."""
