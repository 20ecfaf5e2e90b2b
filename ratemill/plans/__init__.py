"""Multi-step jobs that read and modify stored data. Each is safe to rerun after an interruption at any point."""
