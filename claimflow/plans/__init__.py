"""Multi-step plans that read and write warehouse tables: full builds,
incremental refreshes, quality gates and run accounting."""
