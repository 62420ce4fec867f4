"""The commerce star schema declared on top of the operators."""
