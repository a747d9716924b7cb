"""How models are run together: the lazy model graph, validation before staging,
checked transform and refresh runs, and incremental marts."""
