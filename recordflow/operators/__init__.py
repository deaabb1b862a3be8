"""Multi-step DataFrame transforms shared by several jobs."""
