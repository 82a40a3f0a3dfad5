"""Spark jobs that transform an equipment dealer's ERP extracts into partner feeds."""

from dealerlake.session import build_session
from dealerlake.settings import RunSettings
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import Landing

__all__ = ["Lake", "Landing", "RunSettings", "build_session"]
