"""Executors may not have the library installed, so all task code must be pickled by value with its closure."""

import importlib
import pkgutil
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from haulwatch import llm

# Block the haulwatch import so that unpickling fails on any library code pickled by reference.
LOAD_WITHOUT_LIBRARY = (
    "import pickle, sys; sys.modules['haulwatch'] = None; pickle.load(sys.stdin.buffer)"
)


@pytest.fixture
def definitions():
    """Return every function and class defined in the ``haulwatch.llm`` modules."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(llm.__path__, f"{llm.__name__}.")
    ]
    return [
        value
        for module in modules
        for value in vars(module).values()
        if callable(value) and getattr(value, "__module__", None) == module.__name__
    ]


def test_definitions_unpickle_without_library_installed(definitions, tmp_path):
    command = [sys.executable, "-c", LOAD_WITHOUT_LIBRARY]
    result = subprocess.run(
        command, input=cloudpickle.dumps(definitions), capture_output=True, cwd=tmp_path
    )
    assert result.returncode == 0, result.stderr.decode()
