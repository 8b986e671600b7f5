"""Command-line interface: ``python -m postlane <job> --option value``."""
