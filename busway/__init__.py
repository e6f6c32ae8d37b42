"""busway: bus-corridor analytics as Spark DataFrame jobs.

From GTFS-like timetables, raw vehicle GPS pings and recorded trips, the package
finds the stops and lines along studied stretches of road, infers coach trips
from GPS, compares planned with observed buses per hour, finds the peak hour and
the busiest stop, and measures segment speeds between stops.  Every operator is
a DataFrame transformation over all corridors and days at once.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
