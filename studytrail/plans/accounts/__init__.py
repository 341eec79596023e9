"""The account tree and the grading standards that accounts and courses define."""
