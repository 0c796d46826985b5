"""Structured Streaming jobs: continuous decoding, filtering and watermarked bars."""
