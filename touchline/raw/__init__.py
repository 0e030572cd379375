"""The raw layer: columnar copies of landed JSON files and of the stores."""
