"""Structured Streaming forms of the operators.

Per-key ordered state runs in ``applyInPandasWithState`` processors that
keep each key's last order value, so a re-delivered row (or one older than
the key's progress) is dropped and state stays bounded by the number of
keys. They suit live sources that deliver each key in order; the jobs in
``rivulet.plans.streams`` land rows first and also count late ones.
"""

from rivulet.streaming.runner import run_available
from rivulet.streaming import processors

__all__ = ["processors", "run_available"]
