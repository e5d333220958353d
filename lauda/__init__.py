"""Profile, clean and classify scanned Portuguese court pages on Spark."""

__version__ = "0.1.0"
