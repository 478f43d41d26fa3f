"""Column expressions: code letters, day arithmetic, seeded hashes and encoders."""
