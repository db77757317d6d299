"""Pumpcast: Spark jobs that maintain a warehouse of daily weather and weekly fuel prices."""

from pumpcast.errors import RejectedInput, RunRefused
from pumpcast.session import build_session
from pumpcast.sources.warehouse import Warehouse

__all__ = ["RejectedInput", "RunRefused", "Warehouse", "build_session"]
