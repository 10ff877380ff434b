"""CLI subcommands, one per job."""
