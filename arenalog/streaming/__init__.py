"""Structured Streaming: landing topic records and files in Bronze, exactly-once first
deliveries, and live views."""
