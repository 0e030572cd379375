"""Source data readers and table writers."""
