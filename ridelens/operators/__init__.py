"""DataFrame-to-DataFrame operators over readings, trips, labels and scores."""
