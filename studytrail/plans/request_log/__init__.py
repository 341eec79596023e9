"""Request log jobs: daily summary, log compaction and dump audits."""
