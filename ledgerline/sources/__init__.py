"""Where rows come from: landing folders of CSV files and synthetic tables."""
