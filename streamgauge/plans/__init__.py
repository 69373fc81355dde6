"""Query plan inspection: size estimates and execution plans of running streaming queries."""
