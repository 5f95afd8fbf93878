"""Build, publish and explore linked bioactivity collections on Spark."""

__version__ = "0.1.0"
