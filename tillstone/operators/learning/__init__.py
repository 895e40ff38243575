"""Models trained on full tables. Each pass aggregates the data into statistics of bounded size."""
