"""Column expressions shared by the operators (all built-in Spark functions)."""

from flightframe.functions.columns import *
