"""Test garbage collection in the workers that run boosting passes."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest


def test_worker_gc_skips_library_objects_but_collects_new_garbage():
    script = """
import gc
from riskloom.training.splitting import _settle_worker
_settle_worker()
assert len(gc.get_objects()) < 1000
cycle = []
cycle.append(cycle)
_settle_worker()
del cycle
assert gc.collect() >= 1
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
