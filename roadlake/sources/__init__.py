"""Where data comes from and goes to: feed registry, message logs, lake layout, tables."""
