"""Jobs that load dimension dumps into snapshots, track changes and check data quality."""
