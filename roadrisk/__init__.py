"""Event risk on road networks, computed with PySpark."""

import sys

from pyspark import cloudpickle

from roadrisk.jobs.risk import plan_route, update_risk_table
from roadrisk.operators.areas import AreaIndex
from roadrisk.operators.rates import Prior, area_event_rates
from roadrisk.operators.risk import observed_road_risk, road_segment_risk
from roadrisk.operators.routing import plan_routes
from roadrisk.session import build_session
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.tables import read_table

__all__ = [
    "AreaIndex",
    "Prior",
    "Warehouse",
    "area_event_rates",
    "build_session",
    "observed_road_risk",
    "plan_route",
    "plan_routes",
    "read_table",
    "road_segment_risk",
    "update_risk_table",
]

# Pickle the helpers that run in Python workers by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
