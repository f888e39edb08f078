"""Spark reports and analytics for thermal inspections of electrical equipment."""

from heatgrade.parameters import ALL, ParameterError, Role
from heatgrade.period import Period
from heatgrade.sources.editions import Edition
from heatgrade.sources.tables import Tables

__all__ = ["ALL", "Edition", "ParameterError", "Period", "Role", "Tables"]
