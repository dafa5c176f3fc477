"""Declarative match rules: the rule model, the standard rule set and user-defined rules loaded from table rows."""
