"""Discover jobs by function name prefix, so new jobs need no explicit registration."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from revwatch import plans, streaming


def _find_functions(prefix: str) -> dict[str, Callable]:
    functions = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(prefix) and function.__module__ == module_info.name:
                    functions[name.removeprefix(prefix)] = function
    return dict(sorted(functions.items()))


def get_batch_jobs() -> dict[str, Callable]:
    """Return the `run_*` functions, which compute a result from a session and a data directory."""
    return _find_functions("run_")


def get_streaming_jobs() -> dict[str, Callable]:
    """Return the `start_*` functions, which start a streaming job and return its queries."""
    return _find_functions("start_")


def get_table_creators() -> dict[str, Callable]:
    """Return the `create_*` functions, which generate and write tables."""
    return _find_functions("create_")
