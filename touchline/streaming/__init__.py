"""Tables updated incrementally with Structured Streaming.

Rows can arrive arbitrarily late, so no stream uses a watermark. Late data is never dropped, and
the final tables do not depend on arrival order, batch sizes or restarts.
"""
