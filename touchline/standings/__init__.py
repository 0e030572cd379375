"""Published league standings and per-team history derived from them."""
