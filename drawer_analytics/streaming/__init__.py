"""Structured Streaming jobs: the drawer summary kept current as facts
arrive, the request history kept current as events arrive, and report
requests answered as they are queued."""
