"""Ready-to-run jobs over an export folder."""
