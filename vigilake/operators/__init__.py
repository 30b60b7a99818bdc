"""Generic DataFrame operators with no dependency on the adverse event domain."""
