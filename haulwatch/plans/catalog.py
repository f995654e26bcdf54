"""Registry of predefined queries: every public function in the query modules, keyed by name."""

import inspect

from haulwatch.plans import (
    anomalies,
    estimates,
    logs,
    saved_model,
    streams,
    training,
    views,
)

QUERIES = {
    name: function
    for module in (views, logs, anomalies, saved_model, training, estimates, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
