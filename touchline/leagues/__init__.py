"""League and team dimensions, and stadium geocoding."""
