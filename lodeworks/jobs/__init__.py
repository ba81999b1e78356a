"""End-to-end jobs that read from and write to paths. ``lodeworks.cli`` exposes each as a subcommand."""
