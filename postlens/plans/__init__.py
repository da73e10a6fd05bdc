"""Multi-step workflows that persist their results and are safe to rerun."""
