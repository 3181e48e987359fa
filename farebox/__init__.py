"""farebox: ticketing analytics for a passenger-bus company, written as Spark jobs.

The package turns the company's sales tables (tickets, trips, routes, buses,
customers, employees and their lookups) into reports, data-quality checks,
guarded table changes, change-feed merges and streaming jobs.  Every job is a
function from DataFrames to DataFrames, so Catalyst plans the whole query and
the same code runs on a laptop or on a large cluster.
"""

from farebox.sources.tables import Tables, as_tables
from farebox.session import build_session

__all__ = ["Tables", "as_tables", "build_session"]
