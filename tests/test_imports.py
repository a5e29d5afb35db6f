"""The library imports on its own: no session needed, nothing from the entry module or the check scripts."""

import os
import subprocess
import sys

CHECK = """
import importlib, pkgutil, sys
import blotter
names = [m.name for m in pkgutil.walk_packages(blotter.__path__, "blotter.")]
assert "blotter.plans.incident_table" in names
for name in names:
    importlib.import_module(name)
bad = [m for m in sys.modules if m == "_checks" or m.startswith("_checks.") or m == "__spark_entry__"]
assert not bad, bad
"""


def test_every_module_imports_standalone():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    result = subprocess.run([sys.executable, "-c", CHECK], cwd=repo, env=env, capture_output=True, text=True,
                            timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
