"""Retail order marts on Spark.

Loads the shop's delimited source files into typed bronze tables, cleans them
with declarative row rules into silver tables and builds gold reports on
orders, units and revenue. Every transform is a DataFrame -> DataFrame
function so that Catalyst can prune, push down and plan it at any scale.
"""

__all__ = ["tables", "session"]
