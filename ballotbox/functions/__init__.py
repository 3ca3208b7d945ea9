"""Column expressions: message decoding, JSON, hashing, time and text helpers."""
