"""Replicate database tables and keep them in sync with their source using Spark."""

import logging

from rowferry.layouts import Field, Layout

__all__ = ["Field", "Layout"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
