"""Command-line interface with one subcommand for each deployed or scheduled job and each report."""
