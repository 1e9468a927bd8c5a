"""Structured Streaming jobs for the change feed and incoming CSV exports.

Change events can be duplicated, out of order or weeks late, and none may be lost. The jobs therefore use no
watermark, which would drop late data, and their results do not depend on arrival order or micro-batch boundaries.
"""
