"""Registry of all queries by name, for the CLI and for batch execution."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from recoup.plans.disputes import queries as disputes
from recoup.plans.drawback import queries as drawback
from recoup.plans.fraud import queries as fraud
from recoup.plans.orders import queries as orders
from recoup.plans.quality import queries as quality

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (drawback, orders, disputes, fraud, quality)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
