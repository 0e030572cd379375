"""Link forum threads to the matches they discuss and persist the links."""
