"""Label mappings of complaints and outages.

Labels match exactly: case, blanks and accents count, so any variant falls to the
catch-all value. Exact matching is what the report counts on; cleaning labels would
change its numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG, ReportConfig


def network_indicator(feedback: Column, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Network class of an engineer feedback label; anything else, NULL included, is Unknown."""
    return (
        F.when(feedback.isin(*config.optimization_feedback), F.lit("Optimization"))
        .when(feedback.isin(*config.non_network_feedback), F.lit("Non Network"))
        .when(feedback.isin(*config.operation_feedback), F.lit("Operation"))
        .otherwise(F.lit("Unknown"))
    )


def complaint_technology(raw: Column, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Radio generation of a raw complaint technology label; anything else is Unknown."""
    expr = None
    for label, generation in config.raw_technology_map:
        expr = (F.when if expr is None else expr.when)(raw == F.lit(label), F.lit(generation))
    return expr.otherwise(F.lit("Unknown"))


def fault_count_columns(fault_type: Column, config: ReportConfig = DEFAULT_CONFIG) -> list[Column]:
    """One count aggregate per configured fault type: rows whose label equals it exactly."""
    return [
        F.count_if(fault_type == F.lit(label)).alias(column)
        for column, label in config.fault_types
    ]
