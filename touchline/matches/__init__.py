"""Match pipeline: from the source feed to the match store and the processed table."""
