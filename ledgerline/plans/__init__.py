"""Named datasets, the scheduled refresh and runnable jobs over a folder of tables."""
